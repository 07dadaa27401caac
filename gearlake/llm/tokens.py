"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gearlake.llm import arrays
from gearlake.llm.arrays import flatten_bytes, list_sizes, sizes_to_offsets, to_numpy
from gearlake.llm.rows import text_or_empty
from gearlake.operators.partitioning import rebalance_scan

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODED_BYTES = 6 * 2**20
_REMEMBERED_WORDS = 2**19
_WORDS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """The JSON definition at ``path``, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level tokenizers always split before a word's leading space, and between a letter and the
    punctuation after it. For these tokenizers, texts are split at those boundaries and each
    distinct word is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(symbol in vocabulary for symbol in ByteLevel.alphabet())
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Exclude control characters and the leading bytes of Unicode whitespace and added tokens.
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        self._is_letter = np.isin(np.arange(256), list(ascii_letters.encode()))
        self._ends_word = np.isin(np.arange(256), list(f"{punctuation}\n".encode()))
        for token_id, token in added_tokens.items():
            self._ends_word[list(token.content.encode())] = False
            self._token_bytes[token_id] = len(token.content.encode())
            self._begins_word[token.content.encode()[0]] = False
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if not self._by_word:
            encoded = [self._call(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, offsets = flatten_bytes(texts)
        candidates = np.flatnonzero(data < ord("A"))
        splits = np.sort(
            np.append(candidates[self._may_cut(data, candidates)], offsets),
            kind="stable",
        )
        # Discard splits at a text's last byte, since the lookahead byte belongs to the next text.
        splits = splits[
            np.isin(
                splits, np.setdiff1d(offsets - 1, offsets), invert=True, kind="table"
            )
        ]
        words = arrays.to_binary_array(data, splits).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = sizes_to_offsets(list_sizes(encoded))
        return (
            to_numpy(encoded.flatten()),
            token_offsets[np.searchsorted(splits, offsets)],
        )

    def _may_cut(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        padded = np.pad(data, (1, 2))
        before = padded[positions]
        current = padded[1:][positions]
        after = padded[2:][positions]
        is_word_start = (current == 0x20) & self._begins_word[after]
        return is_word_start | self._is_letter[before] & self._ends_word[current]

    def _call(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching new words until the cache is full."""
        indices = to_numpy(pc.index_in(words, self._words).fill_null(-1)).copy()
        is_miss = indices < 0
        indices[is_miss] = len(self._words) + np.arange(np.count_nonzero(is_miss))
        ids = pa.concat_arrays([self._ids, self._encode_words(words.filter(is_miss))])
        if len(self._words) < _REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.filter(is_miss)]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated runs of words, then split the ids per word by token byte length."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        can_concat = self._may_cut(data, starts) & (np.diff(offsets) > 1)
        can_concat[::_WORDS_PER_CALL] = False
        runs = np.split(data, starts[~can_concat])
        ids = np.concatenate([self._call(run.tobytes().decode()) for run in runs])
        return arrays.to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def broadcast_encoder(tokenizer_path: str | None) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder whose word cache is reused across tasks.

    Only the tokenizer JSON is broadcast, so executors need neither the file nor this library.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"json": read_tokenizer(tokenizer_path)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["json"])
        return broadcast.value["encoder"]

    return get_encoder


def token_count(tokenizer_path: str | None = None) -> Column:
    """Count the tokens in ``text``, plus one end-of-document token. Null is treated as empty."""
    get_encoder = broadcast_encoder(tokenizer_path)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_encoder()
        for texts in batches:
            chunks = (
                texts[chunk_slice]
                for chunk_slice in arrays.iter_chunk_slices(texts, _ENCODED_BYTES)
            )
            yield pa.array(
                np.concatenate(
                    [np.diff(encoder.encode(chunk)[1]) + 1 for chunk in chunks]
                )
            )

    return count_tokens(make_valid_utf8(text_or_empty()))


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int = 2048,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only documents that exceed ``max_length``.

    Only a document's first piece can be shorter than ``max_length``. Returns ``(doc_id, piece,
    start, length, ids)``, where ``ids`` holds little-endian uint32 values. Null text is treated as
    empty and yields only ``eos_id``. Every row is encoded, even if its id is null or duplicated.
    """
    if max_length < 1:
        raise ValueError("a piece has at least one token")
    get_encoder = broadcast_encoder(tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in arrays.split_batches(batches, "text", _ENCODED_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_length)
            rows, piece_indices = arrays.expand_sizes(piece_counts)
            ends = (
                token_counts[rows]
                - (piece_counts[rows] - 1 - piece_indices) * max_length
            )
            lengths = np.minimum(ends, max_length)
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": arrays.to_binary_array(ids, sizes_to_offsets(lengths)),
                }
            )

    text = make_valid_utf8(text_or_empty()).alias("text")
    return rebalance_scan(docs.select(col("doc_id").cast("long"), text)).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
