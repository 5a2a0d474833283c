"""Comparisons between the symbols of each watchlist.

A watchlist is a user-defined ordered list of names and symbols. Symbols are matched exactly, may be
duplicated and may have no bars. Many users track the same symbols, so correlations are computed once
per distinct symbol set and then joined back to the watchlists.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    unix_date,
)

from barframe.functions.windows import symbol_date_window, unbounded_frame
from barframe.kernels import tile_results
from barframe.operators.peers import MIN_SHARED_DATES, packed_returns
from barframe.operators.selection import filter_by_symbols, filter_by_symbol_ranges
from barframe.plans.chunks import CHUNK_OFFSETS_SQL, to_chunks, pad_chunk_values
from barframe.plans.graphs import minimum_spanning_forest
from barframe.plans.partitions import spread
from barframe.plans.salting import lookup_join, salted_join
from barframe.plans.tiles import map_tiles, packed, with_blocks
from barframe.plans.top import top_score_per_key
from barframe.settings import require_choice
from barframe.sinks.scratch import materialize

ALIGNMENTS = ("position", "date")

RANGE = ("start_date", "end_date")

# Number of symbols per block. A task compares one block of a watchlist with another.
BLOCK_SIZE = 512


class _SymbolSets(NamedTuple):
    """The ``set_id`` of each watchlist, and the symbols of each set with their block assignments."""

    lists: DataFrame
    members: DataFrame


def resolve_symbols(
    watchlists: DataFrame, catalog: DataFrame, bars: DataFrame
) -> DataFrame:
    """Enrich each entry with its catalog name, bar count, and the date and close of its latest bar."""
    bar_stats = bars.groupBy("symbol").agg(
        count("*").alias("n_bars"),
        F.max("bar_date").alias("last_date"),
        max_by("close_price", "bar_date").alias("last_close"),
    )
    symbol_lookup = bar_stats.join(
        catalog.selectExpr("symbol", "display_name AS catalog_name"), "symbol", "full"
    )
    return salted_join(watchlists, symbol_lookup, ["symbol"], "left").selectExpr(
        *watchlists.columns,
        "catalog_name",
        "coalesce(n_bars, 0) AS n_bars",
        "last_date",
        "last_close",
    )


def select_best_entries(entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each watchlist's entry with the highest ``mean_return_pct`` in ``scores``, or nulls if none is scored.

    Ties are broken by the lowest ``ordinal``.
    """
    best_entries = top_score_per_key(
        salted_join(entries, scores, ["symbol"]),
        ["watchlist_id"],
        "mean_return_pct",
        ["ordinal"],
    )
    watchlist_ids = entries.select("watchlist_id").distinct()
    return watchlist_ids.join(best_entries, "watchlist_id", "left").select(
        "watchlist_id", "display_name", "symbol", "mean_return_pct"
    )


def align_closes(
    bars: DataFrame, watchlists: DataFrame, align: str = "position"
) -> DataFrame:
    """Align each watchlist's closes into arrays with one element per entry, null where the close is missing.

    ``position`` alignment ignores dates and returns a row per ``bar_no``, up to the length of the watchlist's
    longest series. ``date`` alignment returns a row per ``bar_date`` on which any entry has a bar.
    Series are shuffled in chunks of consecutive closes and transposed only after the last shuffle.
    """
    require_choice("align", align, ALIGNMENTS)
    by_position = align == "position"
    slot = (
        row_number().over(symbol_date_window())
        if by_position
        else unix_date("bar_date")
    )
    indexed_bars = filter_by_symbols(bars, watchlists).withColumn("slot", slot)
    # A watchlist can be assumed to fit in one task, since each output row must hold all of its entries.
    watchlist_window = Window.partitionBy("watchlist_id").orderBy("ordinal")
    position_columns = {
        "entry_no": row_number().over(watchlist_window),
        "n_entries": count("*").over(unbounded_frame(watchlist_window)).cast("int"),
    }
    entries = watchlists.select("watchlist_id", "ordinal", "symbol").withColumns(
        position_columns
    )
    chunks = salted_join(
        entries,
        pad_chunk_values(to_chunks(indexed_bars, col("slot"), "close_price")),
        ["symbol"],
    )
    offsets_sql = f"filter({CHUNK_OFFSETS_SQL}, place -> getbit(present, place) = 1)"
    row_sql = "struct(chunk + place AS slot, transform(columns, values -> values[place]) AS closes)"
    aligned = _align_chunks(chunks).selectExpr(
        "watchlist_id", f"inline(transform({offsets_sql}, place -> {row_sql}))"
    )
    alignment_key = (
        "slot AS bar_no" if by_position else "date_from_unix_date(slot) AS bar_date"
    )
    return aligned.selectExpr("watchlist_id", alignment_key, "closes")


def symbol_corr(
    bars: DataFrame,
    watchlists: DataFrame,
    align: str = "position",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each watchlist's full correlation matrix of close prices, dropping nulls pairwise.

    ``position`` alignment matches the n-th bars of two series regardless of date. Use ``date``
    when the symbols have different trading calendars.
    """
    require_choice("align", align, ALIGNMENTS)
    watchlist_bars = filter_by_symbols(bars, watchlists)
    if align == "position":
        series = build_close_histories(watchlist_bars).selectExpr(
            "symbol", "history.close_price AS values"
        )
    else:
        closes = watchlist_bars.filter("close_price IS NOT NULL")
        series = closes.groupBy("symbol").agg(
            *packed(unix_date("bar_date"), "close_price")
        )
    symbol_sets = _build_symbol_sets(watchlists, block_size)
    member_series = salted_join(symbol_sets.members, series, ["symbol"], "left")
    return _join_sets_to_watchlists(
        symbol_sets,
        map_tiles(
            member_series, ["set_id"], tile_results.matrix, tile_results.MATRIX_SCHEMA
        ),
    )


def compute_close_matrices_in_ranges(
    requests: DataFrame, watchlists: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute the close correlation matrix for the ``watchlist_id`` and :data:`RANGE` of each row in ``requests``.

    Series are aligned by bar position within the date range. Each cell includes the ``ordinal`` and ``name``
    of both symbols' first watchlist entries, which are used to order and label the matrix.
    """
    matrix_keys = ["set_id", *RANGE]
    entries = watchlists.join(
        requests.select("watchlist_id").distinct(), "watchlist_id", "left_semi"
    )
    symbol_sets = _build_symbol_sets(entries, BLOCK_SIZE)
    request_sets = materialize(
        lookup_join(requests, symbol_sets.lists.drop("n_symbols"), ["watchlist_id"]),
        "asked-sets",
    )
    members = materialize(
        salted_join(
            request_sets.select(matrix_keys).distinct(), symbol_sets.members, ["set_id"]
        ),
        "members",
    )
    # Precompute the cumulative bar count per calendar day so that slicing a date range takes two lookups.
    days_until_next = "coalesce(get(history, index + 1).day - bar.day, 1)"
    histories = build_close_histories(
        filter_by_symbol_ranges(bars, members)
    ).selectExpr(
        "symbol",
        "history.close_price AS values",
        "history[0].day AS day_one",
        f"flatten(transform(history, (bar, index) -> array_repeat(index + 1, {days_until_next}))) AS bars_by_day",
    )
    start_offset, end_offset = (
        f"coalesce(get(bars_by_day, least(unix_date({bound}) - day_one, size(bars_by_day)) - 1), 0)"
        for bound in RANGE
    )
    sliced_series = salted_join(members, histories, ["symbol"], "left").selectExpr(
        *members.columns,
        f"slice(values, {start_offset} + 1, greatest({end_offset} - {start_offset}, 0)) AS values",
    )
    # Cells far outnumber entries, so shuffle only the upper triangle of each symmetric matrix, once, to join labels.
    upper_triangles = (
        map_tiles(
            sliced_series,
            [*matrix_keys, "_blocks"],
            tile_results.matrix,
            tile_results.MATRIX_SCHEMA,
        )
        .filter("symbol_a <= symbol_b")
        .withColumns(
            {
                "block_a": _label_block_id("symbol_a"),
                "block_b": _label_block_id("symbol_b"),
            }
        )
    )
    request_labels = salted_join(
        request_sets, _build_label_block_pairs(entries), ["watchlist_id"]
    )
    cells = salted_join(
        request_labels,
        upper_triangles,
        [*matrix_keys, "block_a", "block_b"],
        demand=request_sets.select(matrix_keys),
    )
    label_lookups = (
        f"labels_{side}[array_position(symbols_{side}, symbol_{side}) - 1] AS {side}"
        for side in "ab"
    )
    symmetric_pairs = "IF(symbol_a = symbol_b, array(struct(a, b)), array(struct(a, b), struct(b AS a, a AS b)))"
    label_columns = [
        f"{side}.{name} AS {name}_{side}"
        for side in "ab"
        for name in ("symbol", "ordinal", "name")
    ]
    return (
        cells.selectExpr("*", *label_lookups)
        .selectExpr(
            *requests.columns, f"inline({symmetric_pairs})", "n_pairs", "correlation"
        )
        .selectExpr(*requests.columns, *label_columns, "n_pairs", "correlation")
    )


def build_close_histories(bars: DataFrame) -> DataFrame:
    """Collect each symbol's bars into a sorted ``history`` array of (epoch day, close), keeping null closes."""
    bar_struct = "struct(unix_date(bar_date) AS day, close_price)"
    return bars.groupBy("symbol").agg(
        expr(f"sort_array(collect_list({bar_struct})) AS history")
    )


def diversification(
    bars: DataFrame,
    watchlists: DataFrame,
    min_dates: int = MIN_SHARED_DATES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each watchlist's mean return correlation between distinct symbols, and its least correlated pair.

    A pair is included if it shares at least ``min_dates`` dates with returns and neither series is constant on them.
    """
    kernel = partial(tile_results.pair_summary, min_shared=min_dates)
    symbol_sets = _build_symbol_sets(watchlists, block_size)
    members = salted_join(
        symbol_sets.members,
        packed_returns(filter_by_symbols(bars, watchlists)),
        ["symbol"],
    )
    summaries = (
        map_tiles(members, ["set_id"], kernel, tile_results.SUMMARY_SCHEMA)
        .groupBy("set_id")
        .agg(
            expr("sum(n_pairs) AS n_pairs"),
            expr("sum(total) AS total"),
            expr("min(struct(strength, symbol_a, symbol_b, correlation)) AS weakest"),
        )
    )
    return salted_join(symbol_sets.lists, summaries, ["set_id"], "left").selectExpr(
        "watchlist_id",
        "n_symbols",
        "coalesce(n_pairs, 0) AS n_pairs",
        "total / n_pairs AS mean_corr",
        "weakest.symbol_a",
        "weakest.symbol_b",
        "weakest.correlation AS min_corr",
    )


def spanning_tree(
    bars: DataFrame,
    watchlists: DataFrame,
    min_dates: int = MIN_SHARED_DATES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the maximum spanning forest of each watchlist's return correlation graph.

    Each tile is reduced to its local forest, which is final for single-block watchlists. The forests
    of larger watchlists are merged with joins, so no task has to hold the whole watchlist.
    """
    kernel = partial(tile_results.strongest_forest, min_shared=min_dates)
    symbol_sets = _build_symbol_sets(watchlists, block_size)
    members = salted_join(
        symbol_sets.members,
        packed_returns(filter_by_symbols(bars, watchlists)),
        ["symbol"],
    )
    edges = materialize(
        map_tiles(members, ["set_id", "_blocks"], kernel, tile_results.FOREST_SCHEMA),
        "edges",
    )
    multi_block_edges = edges.filter("_blocks > 1").selectExpr(
        "*",
        "struct(set_id, symbol_a AS symbol) AS a",
        "struct(set_id, symbol_b AS symbol) AS b",
    )
    merged = minimum_spanning_forest(
        multi_block_edges, [desc("strength"), "symbol_a", "symbol_b"]
    )
    forests = edges.filter("_blocks = 1").unionByName(merged)
    return _join_sets_to_watchlists(
        symbol_sets, forests.select("set_id", "symbol_a", "symbol_b", "correlation")
    )


def get_distinct_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols in each watchlist."""
    return watchlists.select("watchlist_id", "symbol").distinct()


def _build_symbol_sets(
    watchlists: DataFrame, block_size: int = BLOCK_SIZE
) -> _SymbolSets:
    """Deduplicate symbol sets by an order-independent 128-bit hash, which avoids collecting any watchlist."""
    members = get_distinct_members(watchlists)
    watchlist_sets = members.groupBy("watchlist_id").agg(
        expr(
            "concat_ws('-', hex(bit_xor(xxhash64(0, symbol))), hex(bit_xor(xxhash64(1, symbol)))) AS set_id"
        ),
        count("*").alias("n_symbols"),
    )
    set_members = (
        members.join(watchlist_sets, "watchlist_id").drop("watchlist_id").distinct()
    )
    return _SymbolSets(
        watchlist_sets,
        with_blocks(set_members, expr(f"ceil(n_symbols / {block_size})")).drop(
            "n_symbols"
        ),
    )


def _build_label_block_pairs(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and block pair, with each block's symbols and the labels of their first entries."""
    labels = (
        watchlists.groupBy("watchlist_id", "symbol")
        .agg(
            F.min("ordinal").alias("ordinal"),
            min_by("display_name", "ordinal").alias("name"),
        )
        .withColumn(
            "_blocks",
            ceil(count("*").over(Window.partitionBy("watchlist_id")) / BLOCK_SIZE),
        )
        .groupBy("watchlist_id", _label_block_id("symbol").alias("block"))
        .agg(expr("collect_list(struct(symbol, ordinal, name)) AS labels"))
        .withColumn("symbols", col("labels.symbol"))
    )
    left, right = (
        labels.toDF(
            "watchlist_id", f"block_{side}", f"labels_{side}", f"symbols_{side}"
        )
        for side in "ab"
    )
    return left.join(right, "watchlist_id")


def _label_block_id(symbol: str) -> Column:
    return expr(f"pmod(xxhash64({symbol}), _blocks)")


def _join_sets_to_watchlists(
    symbol_sets: _SymbolSets, set_results: DataFrame
) -> DataFrame:
    return salted_join(
        symbol_sets.lists.drop("n_symbols"), set_results, ["set_id"]
    ).drop("set_id")


def _align_chunks(chunks: DataFrame) -> DataFrame:
    """Per watchlist and chunk, collect values into ``columns`` in entry order and OR the ``present`` bitmasks."""
    # An entry with no bars in a chunk has no row for it, so pad the missing positions with nulls.
    gap_padding = "array_repeat(no_values, entry.entry_no - coalesce(get(found, index - 1).entry_no, 0) - 1)"
    columns_sql = f"flatten(transform(found, (entry, index) -> concat({gap_padding}, array(entry.values))))"
    trailing_padding = (
        "array_repeat(no_values, n_entries - element_at(found, -1).entry_no)"
    )
    return (
        spread(chunks, "watchlist_id", "chunk")
        .groupBy("watchlist_id", "chunk", "n_entries")
        .agg(
            expr("sort_array(collect_list(struct(entry_no, values))) AS found"),
            expr("bit_or(present) AS present"),
        )
        .withColumn("no_values", lit(None).cast("array<double>"))
        .withColumn("columns", expr(f"concat({columns_sql}, {trailing_padding})"))
    )
