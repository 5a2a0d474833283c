import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from barframe.llm import token_files
from barframe.llm.kernels import simple8b, tokenizing
from barframe.llm.kernels.tokenizing import TextEncoder
from barframe.llm.queries import get_tokenizer_path
from barframe.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    as_multiset,
    sort_by_id,
    collect_as_multiset,
    make_document_rows,
    edge_case_rows,
    generate_text,
    table,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip_ids_in_order(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(token_files, "SEGMENT_TEXT_BYTES", 700)
    path = str(tmp_path / "tokens é")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    write_token_files(
        table(spark, edge_case_rows()), path, get_tokenizer_path(name), end_id=1
    )
    stored = read_token_files(spark, path)
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in edge_case_rows()
    ]
    assert collect_as_multiset(stored, "doc_id", "ids") == as_multiset(expected)

    rows = stored.orderBy("start").collect()
    offset = 0
    assert [row.doc_id for row in rows] == [
        row[0] for row in sort_by_id(edge_case_rows())
    ]
    for row in rows:
        checksum = zlib.crc32(np.array(row.ids, "<u4"))
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            offset,
            len(row.ids),
            checksum,
        )
        offset += row.n_tokens


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path, word_tokenizer):
    docs = table(
        spark, make_document_rows([generate_text(seed, 50) for seed in range(6)])
    )
    write_token_files(docs, str(tmp_path), word_tokenizer, 1, n_files=1)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), word_tokenizer, 1)
    (data_file,) = (tmp_path / "data").iterdir()
    # Simulate a partial file left by a lost task, then a bit flip in the data file.
    content = data_file.read_bytes()
    data_file.with_name("part-000000-lost.s8b").write_bytes(content[:100])
    assert read_token_files(spark, str(tmp_path)).count() == 6
    data_file.write_bytes(content[:200] + bytes([content[200] ^ 1]) + content[201:])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_per_word_encoding_matches_full_text_encoding(monkeypatch, word_tokenizer):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_IDS", 500)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoder = TextEncoder(tokenizer.to_str(), 1)
    fragments = st.sampled_from(
        [
            *"aBsΣİ1.,;!?'|<> \n\t\x1c\x85 ̸́",
            "'s",
            "'LL",
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
        ]
    )

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.text() | st.lists(fragments, max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check_encodings_match(texts):
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    check_encodings_match()


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_packs_into_one_word(selector):
    codes = np.full(
        simple8b.SLOTS[selector], (1 << int(simple8b.BITS[selector])) - 1, np.uint64
    )
    words, _ = simple8b.pack_words(codes)
    assert (words >> 60).tolist() == [selector]
    assert simple8b.unpack_words(words).tolist() == codes.tolist()


@pytest.mark.parametrize("n_ids", [1, 239, 1024, 1025, 60_000])
def test_decodes_arbitrary_ranges_independently(n_ids):
    rng = np.random.default_rng(n_ids)
    ids = np.minimum(rng.zipf(1.1, n_ids), (1 << 32) - 1).astype(np.uint32)
    ids[n_ids // 2 : n_ids // 2 + 700] = 1
    packed = simple8b.encode(ids)
    for start, stop in [
        (0, n_ids),
        *np.sort(rng.integers(0, n_ids + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(simple8b.decode(packed, start, stop), ids[start:stop])


def test_rare_ids_are_escaped_without_increasing_bit_width():
    ids = np.tile(np.arange(40_000, 40_015, dtype=np.uint32), 1000)
    ids[::100] = 4_000_000_000
    packed = simple8b.encode(ids)
    assert len(packed.escapes) == 150 and len(packed.words) < len(ids) / 14
