"""SentencePiece n-best encoding and decoding.

The search is described in :mod:`barframe.llm.kernels.lattice`. For unigram models, the segmentations match the
SentencePiece library. That library has no n-best search for BPE models; here their pieces are scored by rank, so the
best segmentation may differ from the one produced by BPE merges. All segmentations decode to the same text.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    get,
    isnotnull,
    lit,
    reverse,
    size,
    when,
)

from barframe.llm.corpus import Corpus
from barframe.llm.kernels.pieces import PieceModel
from barframe.llm.plans import broadcast_model
from barframe.settings import require_positive

_EDIT_TYPE = "struct<at: int, n_replaced: int, ids: array<int>>"
_ALTERNATIVE_TYPE = f"struct<score: double, edits: array<{_EDIT_TYPE}>>"
_ENCODING_SCHEMA = f"ids array<int>, score double, alternatives array<{_ALTERNATIVE_TYPE}>, round_trip boolean"


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Segment each full text using the SentencePiece model at ``model_file``, a local path on the submitting machine.

    Returns every input row with these columns:

    - ``ids`` and ``score``: the best segmentation and its log-probability;
    - ``alternatives``: up to ``n_best - 1`` other segmentations, best first. Each has a ``score`` and a short list of
      ``edits`` relative to ``ids``, which :func:`segmentation` applies;
    - ``round_trip``: whether decoding ``ids`` reproduces the text exactly.

    Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if there are none. A null or empty
    text has no ids, a score of 0 and no alternatives. Identical texts get identical results, even when scores tie.
    """
    require_positive("n_best", n_best)
    model = broadcast_model(
        docs.sparkSession, PieceModel(Path(model_file).read_bytes())
    )

    @arrow_udf(_ENCODING_SCHEMA)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from model.value.encode(texts, n_best)

    corpus = Corpus(docs, text="text")
    new_columns = ("ids", "score", "alternatives", "round_trip")
    encoded = corpus.rows.withColumn("encoding", encode("text"))
    return corpus.restore(
        encoded.withColumns({name: col("encoding")[name] for name in new_columns}),
        *new_columns,
    )


def decode_pieces(
    encoded: DataFrame, model_file: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's ids into a new ``decoded`` text column.

    The round trip is lossless if the model has byte pieces and does not normalise. Control pieces are skipped,
    null and unknown ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD. A null list returns null.
    """
    model = broadcast_model(
        encoded.sparkSession, PieceModel(Path(model_file).read_bytes())
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from model.value.decode(id_lists)

    corpus = Corpus(encoded, ids=ids_column)
    return corpus.restore(
        corpus.rows.withColumn("decoded", when(isnotnull("ids"), decode("ids"))),
        "decoded",
    )


def segmentation(rank: Column | int) -> Column:
    """Return the ids of the segmentation at 1-based ``rank`` in :func:`encode_pieces` output, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["n_replaced"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    edits = get("alternatives", lit(rank) - 2)["edits"]
    return when(lit(rank) == 1, col("ids")).otherwise(
        aggregate(reverse(edits), col("ids"), apply_edit)
    )
