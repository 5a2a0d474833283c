"""Check that skew-handling utilities match their naive equivalents and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, median, spark_partition_id

from barframe.functions.windows import unbounded_frame, cumulative_frame
from barframe.operators.revisions import build_revision_history
from barframe.plans.graphs import minimum_spanning_forest, connected_components
from barframe.plans.median import exact_median
from barframe.plans.salting import lookup_join, salted_join
from barframe.plans.segments import MIN_ROWS_CONFIG_KEY, SegmentedSeries
from barframe.plans.top import top_score_per_key
from barframe.queries.loading import BAR_REVISION_HISTORY_SQL
from barframe.sources.tables import read_table
from tests.brute_force import kruskal
from tests.comparison import assert_same_rows, run_sql
from tests.markets import write_market


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("join", "n_answers"), [(salted_join, 1500), (lookup_join, 150)]
)
def test_skew_joins_match_standard_join_and_distribute_hot_key(
    spark, configure, join, n_answers, how, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    left_df = spark.range(3000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id % 200) AS key", "id AS asker"
    )
    right_df = spark.range(n_answers).selectExpr("id % 150 AS key", "id AS answer")
    joined = join(left_df, right_df, ["key"], how)
    assert_same_rows(joined, left_df.join(right_df, "key", how))
    assert max_partition_fraction(joined) < 0.3


@pytest.mark.parametrize(
    "size", [30, 3000], ids=["segments shorter than the lookback", "long segments"]
)
def test_segmented_windows_match_unsegmented_windows(spark, configure, size):
    configure(MIN_ROWS_CONFIG_KEY, 1)
    df = spark.range(size).selectExpr(
        "IF(id % 4 > 0, 0, id % 400) AS key",
        f"id * 3 DIV {size} AS day",
        "id",
        "nullif(hash(id) % 50, 7) AS value",
    )

    def build_lookback_columns(window):
        rolling_sum = F.sum("value").over(window().rowsBetween(-7, 0))
        return {
            "recent": rolling_sum,
            "opener": first("value").over(cumulative_frame(window("day"))),
        }

    def make_window(*partition_cols):
        return Window.partitionBy("key", *partition_cols).orderBy("id")

    segments = SegmentedSeries.of(
        df.union(df.filter("id % 5 = 0")), ["key"], ["day", "id"]
    )
    actual = (
        segments.with_lookback(7, build_lookback_columns, period="day")
        .with_running_sum(col("id"), "so_far", total="overall")
        .with_running_max(col("value"), "peak")
    )
    expected = build_lookback_columns(make_window) | {
        "so_far": F.sum("id").over(cumulative_frame(make_window())),
        "overall": F.sum("id").over(unbounded_frame(make_window())),
        "peak": F.max("value").over(cumulative_frame(make_window())),
    }
    assert_same_rows(actual.rows(), df.withColumns(expected))
    assert (
        max_partition_fraction(actual.cut.filter("peak + so_far + recent IS NOT NULL"))
        < 0.25
    )


def test_duplicate_rows_count_toward_segmentation_threshold(spark, configure):
    configure(MIN_ROWS_CONFIG_KEY, 1000)
    segments = SegmentedSeries.of(
        spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "1 AS id"),
        ["key"],
        ["id"],
    )
    assert (segments.cut.count(), segments.rows().count()) == (1, 6001)


def test_short_series_are_not_segmented(spark):
    assert (
        SegmentedSeries.of(
            spark.range(1000).selectExpr("0 AS key", "id"), ["key"], ["id"]
        ).cut
        is None
    )


def test_revision_history_matches_sql_for_hot_key(spark, configure, tmp_path):
    configure(MIN_ROWS_CONFIG_KEY, 1)
    rng = random.Random(1)
    # Long runs of equal closes span entire segments; short runs fit within a single segment.
    closes = (
        ["1"] * 150 + [rng.choice(["1", "2", None]) for _ in range(150)] + ["2"] * 100
    )
    download_rows = [
        (
            download_id,
            1,
            "HOT",
            f"2024-03-{1 + download_id // 20:02d}",
            "2024-01-02",
            "1",
            "1",
            "1",
            close,
            "1",
        )
        for download_id, close in enumerate(closes)
    ]
    market = write_market(
        tmp_path, {"download_rows": download_rows + download_rows[::3]}
    )
    history = build_revision_history(read_table(spark, market, "download_rows"))
    assert_same_rows(history, run_sql(BAR_REVISION_HISTORY_SQL, market))


@pytest.mark.parametrize("accuracy", [5, 50, 2000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, configure, accuracy):
    configure(MIN_ROWS_CONFIG_KEY, 1)
    df = spark.range(0, 60_000, numPartitions=23).selectExpr(
        "int(log2(id + 1)) + IF(id % 997 = 0, 100, 0) AS key",
        "CASE key % 3 WHEN 0 THEN double(id) WHEN 1 THEN nullif(hash(id) % 3, 2) ELSE hash(id) / 7D END AS value",
    )
    expected = df.groupBy("key").agg(median("value").alias("middle")).dropna()
    assert_same_rows(
        exact_median(df, ["key"], "value", "middle", accuracy),
        expected,
        tolerance=1e-14,
    )


def test_top_score_per_key_breaks_near_ties_by_sort_order(spark):
    rng = random.Random(2)
    key_positions = [
        (key, position) for key in range(40) for position in range(key * 3)
    ]
    rows = [
        (*key_position, rng.choice([None, 0.5, 1 + rng.randrange(6) * 4e-10]))
        for key_position in key_positions
    ]
    expected = []
    for key in range(40):
        scored = [row for row in rows if row[0] == key and row[2] is not None]
        tied = [
            row for row in scored if row[2] >= max(score for *_, score in scored) - 1e-9
        ]
        expected += [(*row, len(scored)) for row in tied[:1]]
    actual = top_score_per_key(
        spark.createDataFrame(rows, "key int, place int, score double"),
        ["key"],
        "score",
        ["place"],
    )
    assert sorted(map(tuple, actual.collect())) == expected


def test_connected_components_of_long_path_star_and_single_edge(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, 1001 + leaf) for leaf in range(200)]
        + [(2001, 2000)]
    )
    labels = connected_components(spark.createDataFrame(edges, "a int, b int"))
    component_stats = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert sorted(map(tuple, component_stats.collect())) == [
        (0, 300, 301),
        (1000, 1200, 201),
        (2000, 2001, 2),
    ]


def test_spanning_forest_matches_kruskal(spark):
    rng = random.Random(3)
    endpoints = [
        rng.sample(range(component * 12, component * 12 + 12), 2)
        for component in range(2)
        for _ in range(40)
    ]
    edges = spark.createDataFrame(
        [(*pair, rank) for rank, pair in enumerate(endpoints)],
        "a int, b int, place int",
    )
    assert (
        sorted(row.place for row in minimum_spanning_forest(edges, ["place"]).collect())
        == kruskal(endpoints)[0]
    )
