"""Encode documents as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
import string
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from panelcast.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    split_text_batches,
    to_binary_array,
)
from panelcast.llm.tables import column_type

ID_TYPE = np.dtype("<u4")

BATCH_BYTES = 1 << 20

# Cache limits per encoder: a 32 MB hash table and up to 16 MB of token ids.
CACHE_SLOT_BITS = 20
MAX_CACHED_IDS = 4 << 20

_KEY_BYTES = 15
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def tokenize(
    documents: DataFrame, vocab_path: str, eos_id: int, max_chunk_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into chunks of at most ``max_chunk_tokens``.

    Each row has ``doc_id``, ``doc_tokens``, ``start`` and ``ids`` (packed little-endian uint32). The file at
    ``vocab_path`` is read on the driver and broadcast to the executors. The tokenizer adds no special tokens.
    """
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(vocab_path).read_text(encoding="utf-8")}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast value across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in split_text_batches(batches, BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // max_chunk_tokens)
            row_indices = lengths_to_row_indices(n_chunks)
            starts = concat_ranges(0, n_chunks) * max_chunk_tokens
            chunks = to_binary_array(
                ids,
                lengths_to_offsets(
                    np.minimum(doc_tokens[row_indices] - starts, max_chunk_tokens)
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "doc_tokens": doc_tokens[row_indices],
                    "start": starts,
                    "ids": chunks,
                }
            )

    schema = f"doc_id {column_type(documents, 'doc_id')}, doc_tokens bigint, start bigint, ids binary"
    return documents.select("doc_id", make_valid_utf8("text").alias("text")).mapInArrow(
        encode_batches, schema
    )


def _build_char_end_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table, indexed by two adjacent bytes, of whether one of ``characters`` may end there."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


# U+180E was whitespace in older Unicode versions. Only letters of up to two bytes can be identified unambiguously.
_MAY_END_SPACE = _build_char_end_table(
    chr(code) for code in range(0x3001) if chr(code).isspace() or code == 0x180E
)
_ENDS_LETTER = _build_char_end_table(filter(str.isalpha, map(chr, range(0x800))))

# Special tokens match this pattern and must not be split, so "_|/>" are not treated as punctuation.
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")
_IS_PUNCTUATION = bytes(
    chr(code) in string.punctuation and chr(code) not in "_|/>" for code in range(256)
)

# A byte-level vocabulary maps each visible Latin-1 byte to itself and the rest to code points starting at U+0100.
_INVISIBLE_BYTES = [
    code for code in range(256) if chr(code).isspace() or not chr(code).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _INVISIBLE_BYTES.index(code) if code in _INVISIBLE_BYTES else code)
    for code in range(256)
)


def _word_boundary_mask(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where byte-level pre-tokenization always splits, regardless of wider context.

    Boundaries occur before a run of whitespace, before punctuation that follows a letter, and before a letter that
    follows a single newline.
    """
    padded = np.frombuffer(b"  " + text + b" ", np.uint8)
    second_prev_byte = padded[:-2]
    prev_byte = padded[1:-1]
    current_byte = padded[2:]
    is_boundary = np.zeros(len(text) + 1, bool)
    indices = np.flatnonzero((current_byte == ord(" ")) | (current_byte == ord("\n")))
    is_boundary[indices] = ~_MAY_END_SPACE[
        second_prev_byte[indices], prev_byte[indices]
    ]
    indices = np.flatnonzero(np.frombuffer(text.translate(_IS_PUNCTUATION), bool))
    is_boundary[indices] = _ENDS_LETTER[second_prev_byte[indices], prev_byte[indices]]
    indices = np.flatnonzero(prev_byte == ord("\n"))
    is_boundary[indices] |= (
        is_boundary[indices - 1]
        & _ENDS_LETTER[prev_byte[indices], current_byte[indices]]
    )
    return is_boundary


def _word_cache_keys(
    data: bytes, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and length into two integers. Keys are unique only for words up to 15 bytes."""
    starts = boundaries[:-1]
    lengths = np.minimum(np.diff(boundaries), _KEY_BYTES + 1)
    int64_windows = np.ndarray(len(data) + 8, "<i8", data + bytes(16), strides=(1,))
    key_low = int64_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    return (
        key_low,
        int64_windows[starts + 8] & _BYTE_PREFIX_MASKS[np.clip(lengths - 8, 0, 7)]
        | lengths << 56,
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces the same ids as encoding the full text.

    Caching applies only to plain byte-level BPE, where no token crosses a word boundary. Other tokenizers
    fall back to encoding the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if not self._by_word:
            return _to_ragged_array(
                [self._encode_text(text) for text in _to_string_array(texts)]
            )
        data, text_offsets = from_binary_array(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, counts = self._look_up(data, boundaries)
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget(self) -> None:
        """Reset the cache. Each slot holds the key of the last word hashed to it and that word's range in ``_ids``."""
        self._table, self._ids = np.zeros(
            (1 << CACHE_SLOT_BITS, 4), np.int64
        ), np.empty(0, ID_TYPE)

    def _look_up(
        self, data: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset and token count in ``_ids``, tokenizing and caching any cache misses."""
        if len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        key_low, key_high = _word_cache_keys(data, boundaries)
        slots = (
            mix64(mix64(key_low).view(np.int64) + key_high) >> 64 - CACHE_SLOT_BITS
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != key_low)
            | (entries[:, 1] != key_high)
            | (np.diff(boundaries) > _KEY_BYTES)
        )

        uncached_words = (
            to_binary_array(np.frombuffer(data, np.uint8), boundaries)
            .take(misses)
            .dictionary_encode()
        )
        ids, offsets = _to_ragged_array(
            [
                self._encode_word(word)
                for word in _to_string_array(uncached_words.dictionary)
            ]
        )
        id_ranges = np.column_stack([len(self._ids) + offsets[:-1], np.diff(offsets)])[
            uncached_words.indices.to_numpy()
        ]
        self._table[slots[misses]] = entries[misses] = np.column_stack(
            [key_low[misses], key_high[misses], id_ranges]
        )
        self._ids = np.append(self._ids, ids)
        return entries[:, 2], entries[:, 3]

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word. Letters with at most one leading space skip pre-tokenization, which would not split them."""
        if word.removeprefix(" ").isalpha():
            return [
                token.id
                for token in self._model.tokenize(
                    charmap_decode(word.encode(), None, _BYTE_SYMBOLS)[0]
                )
            ]
        return self._encode_text(word)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _to_string_array(column: pa.Array) -> np.ndarray:
    return column.cast(pa.string()).fill_null("").to_numpy(zero_copy_only=False)


def _to_ragged_array(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(rows), ID_TYPE), lengths_to_offsets(
        np.fromiter(map(len, rows), np.int64)
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"]) for token in added_tokens
        )
    )
