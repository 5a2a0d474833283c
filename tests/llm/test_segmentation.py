import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat, explode, lit
from sentencepiece import SentencePieceProcessor

from barframe.llm.kernels.pieces import PieceModel
from barframe.llm.segmentation import decode_pieces, encode_pieces, segmentation
from tests.llm.corpora import (
    as_multiset,
    collect_as_multiset,
    make_document_rows,
    edge_case_rows,
    generate_text,
    table,
)


def unigram_model(scores):
    """Serialize a protobuf model containing the unknown piece followed by the given synthetic pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def random_scores(*extra_pieces):
    rng = random.Random(1)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in itertools.product("abé", repeat=size)
    ]
    return {
        piece: rng.uniform(-9, -1)
        for piece in ["▁", *stems, *("▁" + stem for stem in stems[::2]), *extra_pieces]
    }


def all_segmentations(text, pieces):
    if not text:
        yield ()
    for piece in filter(text.startswith, pieces):
        yield from (
            (piece, *rest) for rest in all_segmentations(text[len(piece) :], pieces)
        )


@pytest.mark.parametrize(
    "scores",
    [random_scores(), random_scores("a▁b", "b▁")],
    ids=["within words", "across words"],
)
def test_n_best_segmentations_match_brute_force_and_sentencepiece(
    spark, tmp_path, scores
):
    (tmp_path / "unigram.model").write_bytes(unigram_model(scores))
    processor = SentencePieceProcessor(model_proto=unigram_model(scores))
    rng = random.Random(2)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(100)]
    texts = [" ".join(rng.choices(words, k=1 + i % 4)) for i in range(40)]
    long_text = " ".join(texts)
    encoded = encode_pieces(
        table(spark, make_document_rows([*texts, long_text])),
        str(tmp_path / "unigram.model"),
        n_best=6,
    )
    all_scores = concat(array("score"), "alternatives.score")
    all_ids = array(*map(segmentation, range(1, 7)))
    for text, actual_ids, actual_scores in encoded.select(
        "text", all_ids, all_scores
    ).collect():
        actual_ids = [ids for ids in actual_ids if ids is not None]
        assert len(set(map(tuple, actual_ids))) == len(actual_ids) == len(actual_scores)
        assert all(processor.decode(ids) == text for ids in actual_ids)
        assert [
            sum(map(processor.get_score, ids)) for ids in actual_ids
        ] == pytest.approx(actual_scores, abs=1e-3)
        reference_scores = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode_as_ids(text, 6)
        ]
        assert actual_scores == pytest.approx(reference_scores, abs=1e-3)
        if text != long_text:
            brute_force_scores = [
                sum(map(scores.get, path))
                for path in all_segmentations(f" {text}".replace(" ", "▁"), scores)
            ]
            assert actual_scores == pytest.approx(
                sorted(brute_force_scores, reverse=True)[:6], abs=1e-4
            )


def test_every_segmentation_of_edge_case_rows_decodes_to_original_text(
    spark, piece_model
):
    encoded = encode_pieces(table(spark, edge_case_rows()), piece_model, n_best=3)
    ranked = encoded.withColumn("rank", explode(lit([1, 2, 3]))).withColumn(
        "cut", segmentation(col("rank"))
    )
    decoded = decode_pieces(ranked, piece_model, "cut")
    segmentation_counts = {None: 1, "": 1, " \t\n\x0b\x0c\r ": 2}
    expected = [
        (
            doc_id,
            rank,
            (text or "") if rank <= segmentation_counts.get(text, 3) else None,
        )
        for doc_id, text, _ in edge_case_rows()
        for rank in (1, 2, 3)
    ]
    assert collect_as_multiset(decoded, "doc_id", "rank", "decoded") == as_multiset(
        expected
    )
    assert encoded.select("text", "ids", "alternatives").distinct().count() == len(
        {row[1] for row in edge_case_rows()}
    )


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark, piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    text = f"  Héllo 😀\n{generate_text(1, 40)}"
    id_lists = [
        [1, *processor.encode(text), 2],
        [],
        None,
        [None, -1, 1 << 30],
        [processor.piece_to_id("<0xFF>")],
    ]
    decoded = decode_pieces(
        spark.createDataFrame([[ids] for ids in id_lists], "ids array<int>"),
        piece_model,
    )
    assert [row.decoded for row in decoded.collect()] == [
        text,
        "",
        None,
        "⁇  ⁇  ⁇ ",
        "�",
    ]


def test_arbitrary_text_round_trips(piece_model):
    model = PieceModel(Path(piece_model).read_bytes())
    processor = SentencePieceProcessor(model_file=piece_model)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text() | st.text(" \nthe▁"), min_size=1, max_size=4))
    def check_round_trip(texts):
        (encoded,) = model.encode(pa.array(texts), 3)
        ids = encoded.field("ids")
        assert next(model.decode(ids)).to_pylist() == texts and all(
            encoded.field("round_trip").to_pylist()
        )
        assert [
            processor.decode(token_ids) if token_ids else ""
            for token_ids in ids.to_pylist()
        ] == texts

    check_round_trip()


def test_n_best_search_scales_to_many_tied_paths():
    model = PieceModel(unigram_model({"▁": -1.5, "a": -1.5, "aa": -3.0}))
    (encoding,) = next(model.encode(pa.array(["a" * 3000 + " ? b"]), 5)).to_pylist()
    assert [alternative["score"] for alternative in encoding["alternatives"]] == [
        encoding["score"]
    ] * 4
    assert encoding["ids"][-4:] == [1, 0, 1, 0] and not encoding["round_trip"]
