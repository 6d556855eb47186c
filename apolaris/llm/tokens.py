"""Encode batches of texts as token ids."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from apolaris.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_size,
    to_utf8_buffer,
)

ID_TYPE = np.dtype("<u4")
BYTES_PER_CALL = 2**16


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_SEPARATOR = _build_byte_mask(b" \n")
IS_PUNCTUATION = _build_byte_mask(b".,")
IS_LETTER = _build_byte_mask(string.ascii_letters.encode())

# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
IS_WORD_START = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class TextEncoder:
    """Batch text encoder built from a ``tokenizers`` JSON definition. Does not add special tokens.

    A byte-level tokenizer never merges a word with the text before its leading whitespace, or with a trailing period
    or comma. Texts are therefore split at those boundaries and each distinct word is encoded once, which produces the
    same ids several times faster. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts_at_words = _parts_at_words(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, or an empty array for null."""
        if not self._parts_at_words:
            yield from (self._ids(text.as_py() or "") for text in texts)
            return
        words, word_offsets = _dictionary_encode_words(texts)
        ids = np.concatenate(
            [np.empty(0, ID_TYPE), *map(self._ids, _iter_phrases(words.dictionary))]
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            to_utf8_buffer(words.dictionary)[1],
        )
        id_counts = np.diff(id_offsets)
        word_indices = words.indices.to_numpy()
        for start, end in pairwise(word_offsets):
            yield ids[
                concat_ranges(
                    id_offsets[word_indices[start:end]],
                    id_counts[word_indices[start:end]],
                )
            ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


def _parts_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words and punctuation, and return them dictionary-encoded with per-text word offsets."""
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = IS_SEPARATOR[data[:-1]] & IS_WORD_START[data[1:]]
    # A text's trailing whitespace is not part of the next text's first word.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[1:-1] |= IS_LETTER[data[:-1]] & IS_PUNCTUATION[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pc.dictionary_encode(words), np.searchsorted(boundaries, offsets)


def _iter_phrases(words: pa.Array) -> Iterator[str]:
    """Yield the words in order, concatenated wherever the tokenizer is guaranteed to split them again."""
    for word_slice in iter_slices_by_size(words, BYTES_PER_CALL):
        data, offsets = to_utf8_buffer(words[word_slice])
        starts = offsets[:-1]
        joins_previous = (
            IS_SEPARATOR[data[starts]]
            & (np.diff(offsets) > 1)
            & IS_WORD_START[data.take(starts + 1, mode="clip")]
        )
        joins_previous[0] = False
        for start, end in pairwise([*starts[~joins_previous], len(data)]):
            yield data[start:end].tobytes().decode()
