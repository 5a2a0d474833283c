"""Quality rules: per-document text statistics and per-host boilerplate removal."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from barframe.llm.corpus import Corpus
from barframe.llm.expressions import (
    has_word,
    let,
    split_lines,
    index_range,
    remove_lines,
    words,
)
from barframe.llm.plans import settle
from barframe.plans.salting import salted_join

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    max_documents: int = 3,
    max_share: float = 0.01,
    min_remainder: float = 0.5,
    always_above: int = 10,
) -> DataFrame:
    """Remove each host's boilerplate lines and flag the documents that pass the quality checks.

    A line is boilerplate if it appears in more than ``max_documents`` of its host's documents, and in more than
    ``max_share`` of them. The share threshold is capped at ``always_above`` documents, however large the host.
    Lines are compared after normalising case, numbers and whitespace. Documents with identical text are counted
    once, so that exact duplicates do not turn a text into boilerplate.
    A document is mostly boilerplate if the fraction of its characters that remain is below ``min_remainder``.

    Returns every input row, with ``text`` cleaned and these columns added:

    - the fields of :func:`base_statistics`, computed on the original text;
    - ``n_lines_removed``;
    - ``kept``: true unless ``base_failed`` is set or the document is mostly boilerplate.

    Null or empty texts are unchanged, with all counts 0 and ``kept`` false. Blank lines are never removed.
    Rows with a null host are grouped as one host. Duplicate rows get identical results.
    """
    corpus = Corpus(docs, id="doc_id", text="text", host=host_column)
    hashed_docs = settle(
        corpus.keyed.select(
            "key",
            xxhash64("host", isnull("host")).alias("host"),
            xxhash64("text").alias("content"),
            _hash_lines(col("text")).alias("lines"),
        ),
        "lines",
    )
    occurrences = hashed_docs.select("key", "host", "content", inline("lines"))
    boilerplate = settle(
        _find_frequent_lines(
            hashed_docs, occurrences, max_documents, max_share, always_above
        ),
        "boilerplate",
    )
    removals = (
        salted_join(occurrences.drop("content"), boilerplate, ["host", "line"])
        .groupBy("key")
        .agg(
            collect_list("number").alias("removed"),
            F.sum("length").alias("removed_length"),
        )
    )

    docs_with_stats = corpus.keyed.withColumns(
        {"base": base_statistics(col("text")), "length": length("text")}
    )
    is_mostly_boilerplate = col("length") - col("removed_length") < min_remainder * col(
        "length"
    )
    cleaned_docs = docs_with_stats.join(removals, "key", "left").withColumns(
        {
            **{name: col("base")[name] for name in BASE_COLUMNS},
            "text": remove_lines(col("text"), col("removed")),
            "n_lines_removed": coalesce(array_size("removed"), lit(0)).cast("long"),
            "kept": ~col("base.base_failed")
            & ~coalesce(is_mostly_boilerplate, lit(False)),
        }
    )
    return corpus.restore(cleaned_docs, *BASE_COLUMNS, "n_lines_removed", "kept")


def base_statistics(text: Column) -> Column:
    """Return a struct of quality statistics that depend only on the text itself.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters that match :data:`SYMBOL_PATTERN`;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: true if there are under :data:`MIN_WORDS` words, or over :data:`MAX_REPEAT_PERCENT` percent repeat.
    """
    non_blank_lines = F.filter(split_lines(text), has_word)
    n_dup_lines = let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )

    def build_stats(tokens: Column, n_repeat_words: Column) -> Column:
        n_words = size(tokens).cast("long")
        return struct(
            n_words.alias("n_words"),
            length(array_join(tokens, "")).cast("long").alias("word_chars"),
            coalesce(regexp_count(text, lit(SYMBOL_PATTERN)), lit(0))
            .cast("long")
            .alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            (
                (n_words < MIN_WORDS)
                | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
            ).alias("base_failed"),
        )

    return let(
        words(text),
        lambda tokens: let(
            _count_repeated_words(tokens),
            lambda n_repeats: build_stats(tokens, n_repeats),
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are first sorted as packed longs, with the hash in the high bits and the start index in the low bits.
    Only those that share a hash are built and compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def to_trigram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def pack_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    packed_trigrams = transform(index_range(size(tokens) - 2), pack_trigram)
    candidates = _filter_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    starts = transform(
        candidates, lambda packed: packed.bitwiseAND(0x7FFFFFFF).cast("int")
    )
    duplicates = _filter_duplicates(
        transform(starts, to_trigram_struct), lambda trigram: trigram["words"]
    )
    covered_indices = flatten(
        transform(
            duplicates, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
        )
    )
    return size(array_distinct(covered_indices)).cast("long")


def _filter_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. ``key_fn`` must return an item's leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key_fn(item).isin(
                *(key_fn(get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)


def _hash_lines(text: Column) -> Column:
    """Return each non-blank line's ``number``, ``length`` (including the newline) and hash after normalisation."""

    def to_line_struct(line: Column, number: Column) -> Column:
        single_spaced = trim(regexp_replace(lower(line), r"\s{2,}|[\x09-\x0D]", " "))
        normalised = regexp_replace(single_spaced, "[0-9]+", "0")
        fields = (
            number.alias("number"),
            (length(line) + 1).alias("length"),
            xxhash64(normalised).alias("line"),
        )
        return when(has_word(line), struct(*fields))

    return F.filter(transform(split_lines(text), to_line_struct), isnotnull)


def _find_frequent_lines(
    documents: DataFrame,
    occurrences: DataFrame,
    max_documents: int,
    max_share: float,
    always_above: int,
) -> DataFrame:
    """Return the ``(host, line)`` pairs whose document frequency exceeds both thresholds.

    Distinct counts also shuffle by the counted value, which spreads hot keys across partitions.
    """
    host_counts = documents.groupBy("host").agg(
        count_distinct("content").alias("n_host_documents")
    )
    line_counts = occurrences.groupBy("host", "line").agg(
        count_distinct("content").alias("n_documents")
    )
    recurring_lines = settle(
        line_counts.filter(col("n_documents") > max_documents), "recurring-lines"
    )
    return (
        salted_join(recurring_lines, host_counts, ["host"])
        .filter(
            col("n_documents")
            > least(max_share * col("n_host_documents"), lit(always_above))
        )
        .select("host", "line")
    )
