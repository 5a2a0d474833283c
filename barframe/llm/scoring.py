"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

A network is trained on the corpus to predict a word from its left and right context. A document's score is the sum
of the log-probabilities of its words, masking and predicting one word at a time.

The model is class-based (Brown et al., 1992). The network's inputs and outputs are classes: each frequent word has its
own class, and rare words are grouped by word shape. A word's probability within its class is proportional to its count.
The word count table grows with the corpus, so it is joined to the texts and never collected to the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    isnotnull,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from barframe.llm.corpus import Corpus
from barframe.llm.kernels import ragged
from barframe.llm.kernels.vocabulary import (
    COUNTS_SCHEMA,
    N_BYTE_PAIRS,
    N_SHAPES,
    BYTE_PAIR_MARKER,
    Vocabulary,
    count_words,
    distinct_words_per_text,
)
from barframe.llm.kernels.window_network import Adagrad, WindowNetwork
from barframe.llm.kernels.words import Words, bounded_batches
from barframe.llm.plans import settle, broadcast_model
from barframe.settings import require_positive
from barframe.sinks.scratch import new_scratch_path

_SLICE_BYTES = 6 << 20

# Parameters are shuffled in chunks of _STRIP values and pre-averaged within each of _TASK_GROUPS groups of tasks.
_STRIP = 1 << 14
_TASK_GROUPS = 64
_STRIP_SCHEMA = "strip long, task long, weight long, values binary"

_TERM_SCHEMA = "key long, word long, n_words long, log_likelihood double"


class WindowModel(NamedTuple):
    """A trained model. It can be pickled to score other corpora as long as the table at ``counts_path`` exists."""

    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray
    counts_path: str


def train_window_model(
    docs: DataFrame,
    n_frequent_words: int = 6144,
    radius: int = 2,
    embedding_size: int = 16,
    hidden_size: int = 32,
    mask_rate: float = 1.0,
    n_syncs: int = 4,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> WindowModel:
    """Train a model on all documents.

    Exact counts of all words are written to a table under ``spark.checkpoint.dir``, and the top
    ``n_frequent_words`` each get their own class. The documents are then split across ``n_syncs`` training
    rounds. In each round, every task trains a replica of the network on its documents, and the replicas are
    averaged, weighted by example count (McDonald, Hall and Mann, 2010). Each document is therefore used once,
    with ``mask_rate`` examples per word. At a rate of 1, every word is a target exactly once; a small corpus benefits
    from a higher rate.

    Null and empty texts are ignored, and duplicate rows count each time. With no words, all tokens are equally likely.
    """
    settings = {
        "n_frequent_words": n_frequent_words,
        "radius": radius,
        "mask_rate": mask_rate,
        "n_syncs": n_syncs,
    }
    for name, value in settings.items():
        require_positive(name, value)
    texts = Corpus(docs, text="text").rows.select("text")
    counts_path = new_scratch_path(docs.sparkSession, "word-counts")
    vocabulary = _build_vocabulary(texts, n_frequent_words, counts_path)
    network = WindowNetwork(vocabulary.counts, radius, embedding_size, hidden_size)
    model = WindowModel(
        vocabulary, network, network.initial_parameters(seed), counts_path
    )
    bucket = pmod(xxhash64(lit(seed), "text"), lit(n_syncs))
    for round_id in range(n_syncs):
        replicas = _train_replicas(
            texts.filter(bucket == round_id),
            model,
            mask_rate,
            learning_rate,
            (seed, round_id),
        )
        mean_parameters = _average(replicas)
        model = (
            model._replace(parameters=mean_parameters)
            if len(mean_parameters)
            else model
        )
    return model


def score_documents(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Return every input row with ``n_words``, ``log_likelihood`` and per-word ``pseudo_perplexity`` added.

    Higher perplexity means a text is less similar to the training data. Junk that was common in training has
    low perplexity, so filter both tails or train on clean texts. A text that is null or has no words gets 0, 0
    and null, and extremely long words may produce an infinite perplexity. Each row is scored independently.
    """
    corpus = Corpus(docs, id="doc_id", text="text")
    counts = docs.sparkSession.read.parquet(model.counts_path).filter(
        col("shape") != BYTE_PAIR_MARKER
    )
    log_counts = counts.select(
        col("word").alias("seen_word"), log("count").cast("float").alias("log_count")
    )
    # Partition terms with a null word by document key to avoid skew; otherwise they would all go to one task.
    join_condition = (coalesce("word", "key") == col("seen_word")) & isnotnull("word")
    term = coalesce(col("n_words") * col("log_count").cast("double"), "log_likelihood")
    totals = (
        _compute_likelihood_terms(corpus.keyed, model)
        .join(log_counts, join_condition, "left")
        .groupBy("key")
        .agg(F.sum("n_words").alias("n_words"), F.sum(term).alias("log_likelihood"))
        .withColumn("pseudo_perplexity", exp(-try_divide("log_likelihood", "n_words")))
    )
    scored = corpus.keyed.join(settle(totals, "scores"), "key")
    return corpus.restore(scored, "n_words", "log_likelihood", "pseudo_perplexity")


def _compute_likelihood_terms(keyed_docs: DataFrame, model: WindowModel) -> DataFrame:
    """Compute the terms that sum to each text's ``n_words`` and ``log_likelihood``.

    Each distinct rare ``word`` in a text gets a count term, which defaults to that of an unseen word. One more term,
    with a null ``word``, covers the frequent words, the rare words' classes and those classes' totals.
    """
    model_broadcast = broadcast_model(
        keyed_docs.sparkSession, (model.vocabulary, model.network, model.parameters)
    )
    slice_bytes = _SLICE_BYTES

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network, parameters = model_broadcast.value
        columns = ["key", "word", "n_words", "log_likelihood"]
        for batch in bounded_batches(batches, slice_bytes):
            keys = batch["key"].to_numpy()
            words = Words(batch["text"])
            tokens, rare = vocabulary.tokenize(words)
            text_indices, hashes, positions, counts = distinct_words_per_text(
                words, rare
            )
            log_unseen, log_totals = vocabulary.shares_of_shapes(words, positions)
            class_logp = ragged.segment_sums(
                network.log_probabilities(parameters, tokens, words.counts),
                words.offsets,
            )
            offsets = np.searchsorted(positions, words.offsets)
            n_frequent = words.counts - ragged.segment_sums(counts, offsets)
            base_terms = class_logp - ragged.segment_sums(
                counts * log_totals.astype(np.float32), offsets
            )
            yield pa.record_batch(
                [keys, pa.nulls(len(keys), pa.int64()), n_frequent, base_terms], columns
            )
            yield pa.record_batch(
                [
                    keys[text_indices],
                    hashes,
                    counts,
                    counts * log_unseen.astype(np.float32),
                ],
                columns,
            )

    return keyed_docs.select("key", "text").mapInArrow(score_partition, _TERM_SCHEMA)


def _build_vocabulary(
    texts: DataFrame, n_frequent_words: int, counts_path: str
) -> Vocabulary:
    slice_bytes = _SLICE_BYTES

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            count_words(batch["text"])
            for batch in bounded_batches(batches, slice_bytes)
        )

    partial_counts = texts.mapInArrow(count_partition_words, COUNTS_SCHEMA)
    partial_counts.groupBy("word", "shape").agg(
        F.sum("count").alias("count")
    ).write.parquet(counts_path)
    counts = texts.sparkSession.read.parquet(counts_path)
    is_byte_pair = col("shape") == BYTE_PAIR_MARKER
    frequent_words = (
        counts.filter(~is_byte_pair)
        .orderBy(desc("count"), "word")
        .limit(n_frequent_words)
        .toArrow()
    )
    bucket = when(is_byte_pair, N_SHAPES + col("word")).otherwise(col("shape"))
    totals, sizes = np.zeros((2, N_SHAPES + N_BYTE_PAIRS), np.int64)
    for bucket_id, total, size in (
        counts.groupBy(bucket).agg(F.sum("count"), count("*")).collect()
    ):
        totals[bucket_id], sizes[bucket_id] = total, size
    return Vocabulary(
        frequent_words, totals[:N_SHAPES], sizes[:N_SHAPES], totals[N_SHAPES:]
    )


def _train_replicas(
    texts: DataFrame,
    model: WindowModel,
    mask_rate: float,
    learning_rate: float,
    seeds: tuple[int, int],
) -> DataFrame:
    """Train one replica per task and return its parameters in chunks, with its example count as ``weight``."""
    model_broadcast = broadcast_model(
        texts.sparkSession, (model.vocabulary, model.network, model.parameters)
    )
    slice_bytes, chunk_size = _SLICE_BYTES, _STRIP

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network, parameters = model_broadcast.value
        partition_id = TaskContext.get().partitionId()
        optimiser = Adagrad(parameters, learning_rate)
        rng = np.random.default_rng([*seeds, partition_id])
        n_examples = 0
        for batch in bounded_batches(batches, slice_bytes):
            words = Words(batch["text"])
            tokens, _ = vocabulary.tokenize(words)
            masked_positions = np.resize(
                rng.permutation(len(tokens)), math.ceil(mask_rate * len(tokens))
            )
            network.train(optimiser, tokens, words.counts, masked_positions)
            n_examples += len(masked_positions)
        if n_examples:
            offsets = np.append(
                np.arange(0, len(parameters), chunk_size), len(parameters)
            )
            values = ragged.binary_array(
                optimiser.parameters.view(np.uint8), parameters.itemsize * offsets
            )
            chunk_ids = np.arange(len(values))
            task_ids = np.full_like(chunk_ids, partition_id)
            weights = np.full_like(chunk_ids, n_examples)
            yield pa.record_batch(
                {
                    "strip": chunk_ids,
                    "task": task_ids,
                    "weight": weights,
                    "values": values,
                }
            )

    return texts.mapInArrow(train_partition, _STRIP_SCHEMA)


def _average(copies: DataFrame) -> np.ndarray:
    """Return the weighted mean of the replicas' parameters, or an empty array if there are no replicas."""

    def average_chunks(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("task")
        weights = chunks["weight"].to_numpy()
        values = (
            ragged.flatten_bytes(chunks["values"])[0]
            .view(np.float32)
            .reshape(len(weights), -1)
        )
        mean = (weights / weights.sum()).astype(np.float32) @ values
        merged = {"weight": [weights.sum()], "values": [mean.tobytes()]}
        return pa.table(
            {"strip": chunks["strip"][:1], "task": chunks["task"][:1]} | merged
        )

    partial_means = copies.groupBy("strip", col("task") % _TASK_GROUPS).applyInArrow(
        average_chunks, _STRIP_SCHEMA
    )
    chunks = (
        partial_means.groupBy("strip")
        .applyInArrow(average_chunks, _STRIP_SCHEMA)
        .toArrow()
        .sort_by("strip")
    )
    return np.frombuffer(b"".join(chunks["values"].to_pylist()), np.float32)
