"""Line deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of each window of ``min_run`` line hashes is selected as a fingerprint. All occurrences of a run of that
length select the same line, so comparing only fingerprints misses no duplicates. A shorter run also qualifies if it
has enough words or spans a whole text, so long lines and the lines of short texts are fingerprinted too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from barframe.llm.corpus import Corpus
from barframe.llm.expressions import (
    WHITESPACE,
    WORD_PATTERN,
    has_word,
    let,
    split_lines,
    index_range,
    remove_lines,
)
from barframe.llm.plans import settle, with_group_totals
from barframe.settings import require_positive


def remove_repeated_runs(
    docs: DataFrame, min_run: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove every run of lines that duplicates one starting earlier, in the same document or a previous one.

    A run needs at least ``min_run`` lines or at least ``min_words`` words, so a single paragraph can qualify. A text
    below both thresholds is removed if an earlier text consists of the same lines.

    Lines are trimmed and compared by a 64-bit hash. Blank lines neither count towards a run nor break it, and are
    removed only if they fall inside one. Duplicates are detected on the input and not re-evaluated after removal.

    Returns every input row, with duplicate runs removed from ``text`` and these columns added:

    - ``removed_lines``: the zero-based numbers of the removed lines;
    - ``copied_from``: the ids of the documents in which the removed runs first occur.

    Null texts stay null. An exact duplicate of an earlier text loses all its words, even if the whole row is a duplicate.
    """
    require_positive("min_run", min_run)
    require_positive("min_words", min_words)
    corpus = Corpus(docs, id="doc_id", text="text")
    doc_fingerprints = let(
        _hash_lines(col("text")),
        lambda lines: _select_fingerprints(lines, min_run, min_words),
    )
    fingerprints = settle(
        corpus.keyed.select("key", "id", inline(doc_fingerprints)), "fingerprints"
    )
    matches = with_group_totals(
        fingerprints, ["fingerprint"], col("n_places") > 1, n_places=(F.sum, lit(1))
    )
    removals = (
        _find_duplicate_runs(_extend_matches(matches, min_run, min_words))
        .select(
            "key",
            col("first.id").alias("source"),
            explode(sequence("from_line", "to_line")).alias("number"),
        )
        .groupBy("key")
        .agg(
            collect_set("number").alias("numbers"),
            collect_set("source").alias("sources"),
        )
    )
    deduplicated = corpus.keyed.join(removals, "key", "left").withColumns(
        {
            "text": remove_lines(col("text"), col("numbers")),
            "removed_lines": coalesce(sort_array("numbers"), array()),
            "copied_from": coalesce(sort_array("sources"), array()),
        }
    )
    return corpus.restore(deduplicated, "removed_lines", "copied_from")


def _hash_lines(text: Column) -> Column:
    """Return an array with the ``n_words``, ``hash`` and ``number`` of each non-blank line."""

    def to_line_struct(line: Column, number: Column) -> Column:
        line_hash = xxhash64(btrim(line, lit(WHITESPACE)))
        fields = (
            regexp_count(line, lit(WORD_PATTERN)).alias("n_words"),
            line_hash.alias("hash"),
            number.alias("number"),
        )
        return when(has_word(line), struct(*fields))

    return F.filter(transform(split_lines(text), to_line_struct), isnotnull)


def _select_fingerprints(lines: Column, width: int, min_words: int) -> Column:
    """Return the ``fingerprint`` and surrounding lines (``around``) of each selected line.

    A line is selected if it has the leftmost minimum hash in a window, or could be the longest line of a shorter run.
    """

    def is_short_run_candidate(index: Column) -> Column:
        return (lines[index]["n_words"].cast("long") * (width - 1) >= min_words) | (
            F.size(lines) < width
        )

    def find_min_hash_index(start: Column) -> Column:
        window = F.slice(lines, start + 1, width)["hash"]
        return (
            start
            + let(
                window, lambda hashes: array_position(hashes, array_min(hashes))
            ).cast("int")
            - 1
        )

    def to_fingerprint_struct(index: Column) -> Column:
        start = greatest(index - (width - 1), lit(0))
        context = F.slice(lines, start + 1, index + width - start)
        return struct(
            lines[index]["hash"].alias("fingerprint"), context.alias("around")
        )

    min_indices = transform(
        index_range(F.size(lines) - (width - 1)), find_min_hash_index
    )
    return transform(
        array_union(
            min_indices, F.filter(index_range(F.size(lines)), is_short_run_candidate)
        ),
        to_fingerprint_struct,
    )


def _extend_matches(matches: DataFrame, width: int, min_words: int) -> DataFrame:
    """Extend each matched fingerprint in both directions, returning one row per candidate ``run``.

    Candidates are runs of ``width`` lines where it is the minimum hash, and shorter runs where it is the longest line.
    """
    context, window = col("around"), col("window")

    def sliding_windows(size: Column) -> Column:
        return transform(
            index_range(F.size(context) - (size - 1)),
            lambda start: F.slice(context, start + 1, size),
        )

    is_full_width = F.size(window) == width
    has_min_words = (
        aggregate(window["n_words"], lit(0), lambda total, n_words: total + n_words)
        >= min_words
    )
    is_whole_text = F.size(window) == F.size(context)
    anchor_hash = when(is_full_width, array_min(window["hash"])).otherwise(
        array_max(window)["hash"]
    )
    return (
        matches.withColumn(
            "window",
            explode(flatten(transform(sequence(lit(1), lit(width)), sliding_windows))),
        )
        .filter(
            (is_full_width | has_min_words | is_whole_text)
            & (anchor_hash == col("fingerprint"))
        )
        .select(
            "key",
            "id",
            col("window.hash").alias("run"),
            array_min("window.number").alias("from_line"),
            array_max("window.number").alias("to_line"),
        )
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that duplicate an earlier run, with the location of the ``first`` occurrence.

    To avoid pairwise comparisons, each run is joined only to its first occurrence. A longer match is still fully
    covered, because its candidate runs overlap.
    """
    location = struct("key", "from_line", "id")
    joined = with_group_totals(
        runs,
        ["run"],
        col("n_places") > 1,
        n_places=(F.sum, lit(1)),
        first=(F.min, location),
    )
    return joined.filter(
        (col("first.key") < col("key")) | (col("first.from_line") < col("from_line"))
    )
