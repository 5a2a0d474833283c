"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's *virtual finish time* is the cumulative word
count of its queue, including itself, divided by the source's weight. Scheduling by finish time gives each source its
share of any segment of the mix, and redistributes the share of an exhausted source among the others.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from barframe.llm.corpus import Corpus
from barframe.llm.expressions import words
from barframe.llm.plans import running_total, settle
from barframe.plans.salting import salted_join
from barframe.settings import require_positive

# Weights keyed by source name, or a sequence of weights assigned round-robin to the sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]

_SUMMARY_COLUMNS = ("size", "source_size", "target", "copies", "taken")


class MixResult(NamedTuple):
    """The training stream and per-document summary of a mix.

    ``stream`` has one row for each time a document is sampled, in training order. It adds ``epoch`` and
    ``position``, the document's word offset in the mix.

    ``documents`` has one row per input row. It adds the document's ``size`` in words, its source's ``source_size``
    and ``target``, the number of times it was sampled (``copies``) and the words it contributed (``taken``).
    """

    stream: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    source_column: str = "source",
    seed: int = 0,
) -> MixResult:
    """Sample whole documents until the mix reaches ``budget`` times the word count of the corpus.

    The budget is split across sources by ``weights``. No document is sampled more than ``max_epochs`` times, so each
    target is capped at that multiple of the source's size, and the excess is redistributed by weight. A source may
    miss its target by about the size of one document. The result is deterministic for the same rows and ``seed``.

    Null is treated as a separate source and sorts last when weights are assigned by position. Sources without a
    weight and documents without words are never sampled. Duplicate rows are queued separately. Ties in finish time
    are broken by source order.
    """
    require_positive("max_epochs", max_epochs)
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if budget < 0 or not weight_values or min(weight_values) < 0:
        raise ValueError(
            "weights must be given, and neither they nor the budget may be negative"
        )
    corpus = Corpus(docs, id="doc_id", text="text", source=source_column)
    source = struct(
        isnull("source").alias("is_null"), col("source").cast("string").alias("name")
    )
    word_count = size(words("text")).cast("long")
    doc_sizes = settle(
        corpus.keyed.select("key", source.alias("source"), word_count.alias("size")),
        "sizes",
    )

    sources = _get_weighted_sources(doc_sizes, weights)
    n_words, total_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    word_budget = budget * (n_words or 0)
    fair_share = _compute_fair_share(
        sources, word_budget, total_weight or 0.0, max_epochs
    )
    target = least(fair_share * col("weight"), max_epochs * col("source_size"))
    queued_docs = settle(
        salted_join(doc_sizes, sources.withColumn("target", target), ["source"]).drop(
            "source"
        ),
        "queues",
    )

    schedule = settle(
        _schedule_documents(queued_docs, word_budget, max_epochs, seed), "mix"
    )
    copies = coalesce("count", lit(0))
    doc_summary = queued_docs.join(
        schedule.groupBy("key").count(), "key", "left"
    ).withColumns({"copies": copies, "taken": copies * col("size")})
    return MixResult(
        stream=corpus.restore(
            corpus.keyed.join(schedule, "key").orderBy("position"), "epoch", "position"
        ),
        documents=corpus.restore(
            corpus.keyed.join(doc_summary, "key"), *_SUMMARY_COLUMNS
        ),
    )


def _get_weighted_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``weight`` and ``queue`` (a one-based index in source order)."""
    source_sizes = settle(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    )
    indexed_sources = running_total(source_sizes, [], ["source"], lit(1), "queue")
    return settle(
        indexed_sources.withColumn("weight", _source_weight(weights)), "sources"
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            (col("queue") - 1) % len(weights)
        ]
    named_weights = {
        str(name): float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    weight = when(col("source.is_null"), weights.get(None)).otherwise(
        try_element_at(weight_map, "source.name")
    )
    return coalesce(weight.cast("double"), lit(0.0))


def _compute_fair_share(
    sources: DataFrame, word_budget: float, total_weight: float, max_epochs: int
) -> float:
    """Return the words per unit of weight allocated to sources that are not exhausted.

    Sources are exhausted in order of supply per unit of weight. For each source, assume all earlier ones are exhausted
    and divide the remaining budget by the remaining weight. This is a lower bound on the fair share, and is exact for
    the first source that is not exhausted, so the result is the maximum.
    """
    source_supply = sources.filter("weight > 0").withColumn(
        "supply", max_epochs * col("source_size")
    )
    exhaustion_order = [col("supply") / col("weight"), "queue"]
    cumulative = running_total(
        source_supply, [], exhaustion_order, col("supply"), "supply_so_far"
    )
    cumulative = running_total(
        cumulative, [], exhaustion_order, col("weight"), "weight_so_far"
    )
    remaining_budget = word_budget - col("supply_so_far") + col("supply")
    remaining_weight = greatest(total_weight - col("weight_so_far"), lit(0.0)) + col(
        "weight"
    )
    return cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0


def _schedule_documents(
    queued_docs: DataFrame, word_budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Schedule documents by finish time and return the ``key``, ``epoch`` and ``position`` of those within the budget."""
    candidates = (
        queued_docs.filter("size > 0 AND weight > 0")
        .select(
            "key",
            "queue",
            "weight",
            "size",
            explode(lit(list(range(max_epochs)))).alias("epoch"),
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    with_queue_totals = running_total(
        candidates, ["queue"], ["epoch", "draw", "key"], col("size"), "queued_words"
    )
    finish_time = (col("queued_words") / col("weight")).alias("finish")
    with_finish_time = with_queue_totals.select(
        "key", "queue", "size", "epoch", finish_time
    )
    return (
        running_total(
            with_finish_time, [], ["finish", "queue"], col("size"), "mixed_words"
        )
        .filter(col("mixed_words") <= word_budget)
        .select("key", "epoch", (col("mixed_words") - col("size")).alias("position"))
    )
