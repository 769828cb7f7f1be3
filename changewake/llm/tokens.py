"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from changewake.llm.arrays import (
    to_binary_array,
    split_batches,
    cut,
    flatten_strings,
    lengths_to_offsets,
)
from changewake.llm.corpus import select_texts

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 2 << 20
_MAX_CACHED_WORDS = 690_000
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
_LOWERCASE_WORD_PATTERN = re.compile(f"[{_LETTERS.lower()}]+")
_PROBE_TEXT = " \t\n\v\f\r".join(
    [f"{letter}n{letter} {letter}" for letter in _LETTERS]
    + [f"End{mark}." for mark in _PUNCTUATION]
)

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of up to ``max_length`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` token offset, its
    ``length`` and its ``ids`` as little-endian uint32 values. A null or empty text yields only the
    EOS token. Rows with a null id are dropped, and duplicate rows produce duplicate chunks.
    """
    if max_length < 1:
        raise ValueError("A sequence holds at least one token")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in split_batches(batches, limit=_BATCH_BYTES):
            encode = encode or _build_encoder(Tokenizer.from_str(tokenizer_json.value))
            data, offsets = flatten_strings(
                _concat_binary(encode(batch["text"]), _pack_ids([eos_id]))
            )
            ids = data.view(np.uintc).astype(ID_TYPE)
            row, start, length = cut(np.diff(offsets) // ID_TYPE.itemsize, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": (start // max_length).astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids": to_binary_array(ids, lengths_to_offsets(length)),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _concat_binary(first: pa.Array, second: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(first, second, b"")


def _build_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return the per-word encoder, or the full-text encoder if they disagree on a probe text."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordTokenCache(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    return (
        cache.by_word if cache.by_word(probe) == cache.by_text(probe) else cache.by_text
    )


class _WordTokenCache(dict):
    """Cache of token ids by word, for tokenizers that lowercase text and discard whitespace.

    Most words repeat. On a cache miss, a plain word goes directly to the tokenizer's model,
    bypassing the slow normalizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        self._split_word = tokenizer.model.tokenize
        self._spell_bytes = ByteLevel().normalize_str

    def by_text(self, batch: pa.Array) -> pa.Array:
        return pa.array(
            [_pack_ids(self._encode(text).ids) for text in batch.to_pylist()],
            pa.binary(),
        )

    def by_word(self, batch: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(batch)
        words = word_lists.flatten().dictionary_encode()
        distinct = words.dictionary
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)), distinct
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(distinct, _LETTERS), "")
        ids = _concat_binary(self._look_up(stems), self._look_up(punctuation)).take(
            words.indices
        )
        data, offsets = flatten_strings(ids)
        return to_binary_array(data, offsets[word_lists.offsets.to_numpy()])

    def _look_up(self, words: pa.Array) -> pa.Array:
        words = words.dictionary_encode()
        packed_ids = list(
            map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
        )
        return pa.array(packed_ids, pa.binary()).take(words.indices)

    def __missing__(self, word: str) -> bytes:
        if _LOWERCASE_WORD_PATTERN.fullmatch(word):
            normalized = word if word.isascii() else self._spell_bytes(word)
            ids = [token.id for token in self._split_word(normalized)]
        else:
            ids = self._encode(word).ids
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        return self.setdefault(word, _pack_ids(ids))
