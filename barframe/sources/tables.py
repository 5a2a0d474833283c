"""Read tables with their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barframe import schemas

TABLE_SCHEMAS = {
    "analysis_requests": schemas.ANALYSIS_REQUESTS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "daily_bars": schemas.DAILY_BARS,
    "download_rows": schemas.DOWNLOAD_ROWS,
    "extract_files": schemas.EXTRACT_FILES,
    "intraday_bars": schemas.INTRADAY_BARS,
    "symbol_catalog": schemas.SYMBOL_CATALOG,
    "trading_days": schemas.TRADING_DAYS,
    "watchlists": schemas.WATCHLISTS,
}

# These tables are written by external producers, so their columns are validated on every read.
_VENDOR_TABLES = ("download_rows", "extract_files")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table's ``NAME.parquet`` file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in :data:`TABLE_SCHEMAS` from ``data_dir``."""
    if name in _VENDOR_TABLES:
        return read_validated_parquet(
            spark, table_path(data_dir, name), TABLE_SCHEMAS[name]
        )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``daily_bars`` table from ``data_dir``."""
    return read_table(spark, data_dir, "daily_bars")


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a declared schema, raising on missing columns that Spark would silently fill with nulls."""
    df = spark.read.schema(schema).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, path)
    return df


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in actual_cols]
    if missing_cols:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_cols)}")
