"""Turning texts into token ids with the ``tokenizers`` library."""

import itertools
import os
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barframe.llm.kernels import ragged
from barframe.llm.kernels.word_cache import EncodedWords, WordCache
from barframe.llm.kernels.words import Words

# Words beside every kind of white space, to find out whether a tokenizer takes notice of it.
_PROBE = "  The cat's\n\ntail,  of the\tÉcole \r\n12 3.5 \x0b(x)\x0c- - 中 文 \N{COMBINING ACUTE ACCENT}a\n"

MAX_CACHED_IDS = 12_000_000

_TEXTS_PER_CALL = 256


class TextEncoder:
    """Gives each text the ids that the tokenizer with this JSON ``definition`` gives it, followed by ``end_id``.

    Three short cuts are taken if trying them on the tokenizer shows that they change nothing. Where it drops white
    space and never looks across it, it is asked about each distinct word just once. Final stops and commas then count
    as words of their own, and a word of plain letters goes straight to the model, past normalising and splitting.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        tokenizer = self._tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self._model_alone = Tokenizer(tokenizer.model)
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        added_characters = set("".join(added))
        splitter = tokenizer.pre_tokenizer

        by_word = (
            _encode_each(tokenizer, [_PROBE]).flatten()
            == _encode_each(tokenizer, _PROBE.split()).flatten()
        )
        by_word = by_word and not any(map(str.isspace, added_characters))
        self._cache = WordCache(self._encode_words, MAX_CACHED_IDS) if by_word else None
        splits_stops = splitter and len(splitter.pre_tokenize_str("a, b.")) == 4
        self._detaches_stops = splits_stops and added_characters.isdisjoint(".,")
        normal = (
            tokenizer.normalizer.normalize_str(ascii_letters)
            if tokenizer.normalizer
            else ascii_letters
        )
        parts = (
            [part for part, _ in splitter.pre_tokenize_str(normal)]
            if splitter
            else [normal]
        )
        self._only_lowers_letters = parts == [ascii_letters.lower()] and not any(
            map(str.isalpha, added)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and their number for each text. Null counts as empty."""
        # A task owns one core, and the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._cache:
            words = Words(texts)
            starts, ends = (
                _split_trailing_punctuation(words)
                if self._detaches_stops
                else (words.starts, words.ends)
            )
            ids, per_word, _ = self._cache.look_up(words.data, starts, ends)
            lengths = ragged.segment_sums(
                per_word, np.searchsorted(starts, words.byte_offsets)
            )
        else:
            id_lists = _encode_each(self._tokenizer, texts.fill_null("").to_pylist())
            ids = id_lists.flatten().to_numpy()
            lengths = ragged.list_lengths(id_lists).astype(np.int64)
        return (
            np.insert(ids.view(np.uint32), np.cumsum(lengths), self._end_id),
            lengths + 1,
        )

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> EncodedWords:
        words = ragged.binary_array(data, offsets).cast(pa.string())
        is_plain = pc.ascii_is_alpha(words).to_numpy(False) & self._only_lowers_letters
        others = _encode_each(
            self._tokenizer, words.filter(~is_plain).to_numpy(False).tolist()
        )
        plain = _encode_each(
            self._model_alone,
            pc.ascii_lower(words.filter(is_plain)).to_numpy(False).tolist(),
        )
        places = (
            np.where(is_plain, len(others) + np.cumsum(is_plain), np.cumsum(~is_plain))
            - 1
        )
        id_lists = pa.concat_arrays([others, plain]).take(places)
        return EncodedWords(
            id_lists.flatten().to_numpy(),
            ragged.list_lengths(id_lists),
            np.empty((len(words), 0), np.int64),
        )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    ids, lengths = [], []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids += itertools.chain.from_iterable(id_lists)
        lengths += map(len, id_lists)
    return ragged.list_array(
        np.array(ids, np.int32), ragged.lengths_to_offsets(lengths)
    )


def _split_trailing_punctuation(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the words, where a final full stop or comma after a to z is a word of its own."""
    last = words.data[words.ends - 1]
    before = words.data[words.ends - 2]
    at = np.flatnonzero(
        ((last == ord(".")) | (last == ord(",")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    return np.insert(words.starts, at + 1, words.ends[at] - 1), np.insert(
        words.ends, at, words.ends[at] - 1
    )
