"""Tokenise documents and split them into pieces that fit the sequence length."""

import json
import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from reelbase.llm.words import iter_batch_slices, to_utf8_bytes

ID_BYTES = 4
TOKENIZER_FILE = "byte_bpe_50k.json"

_BATCH_BYTES = 4 << 20
_REMEMBERED_BYTES = 20 << 20
_WORDS_PER_CALL = 256
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"

# Lookup table of the bytes that can end a UTF-8 whitespace character.
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int = 2048,
    eos_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into pieces of at most ``max_length`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers.

    ``tokenizer_path`` points to a byte-level BPE file for the ``tokenizers`` library, by default in
    the ``TOKENIZER_DIR`` directory. It is read on the driver and broadcast to the executors.

    Null or empty text yields one piece containing only ``eos_id``. Every row is treated as a
    document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": _read_byte_level_tokenizer(path)}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        encoder = broadcast.value.setdefault(
            "encoder", _CachingEncoder(broadcast.value["json"])
        )
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                ids, ends = encoder.encode(batch["text"][batch_slice])
                doc_lengths = np.diff(ends, prepend=0) + 1
                yield _build_piece_batch(
                    batch["doc_id"][batch_slice],
                    np.insert(ids, ends, eos_id),
                    doc_lengths,
                    max_length,
                )
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECES)


def _read_byte_level_tokenizer(path: str | Path) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_words or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves its text unchanged."
        )
    return definition


class _CachingEncoder:
    """Tokenizer wrapper that returns the same ids but only tokenises uncached words.

    No token spans a non-whitespace character and the following space, or a letter and a following
    comma or full stop, so texts can safely be split into words at those boundaries. Words are
    cached in first-seen order up to a fixed size limit, which favours common words.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's exclusive end offset."""
        encoded = to_utf8_bytes(texts)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_ends = np.cumsum([len(text) for text in encoded], dtype=np.int64)
        is_boundary = _word_boundary_mask(data)
        is_boundary[0] = is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)

        words = _to_binary_array(data, boundaries).dictionary_encode()
        _, offsets, ids = self._ids_of(words.dictionary).take(words.indices).buffers()
        ends = np.frombuffer(offsets, np.int64, len(boundaries))[
            np.searchsorted(boundaries, text_ends)
        ]
        return np.frombuffer(ids, "<u4", ends[-1] // ID_BYTES), ends // ID_BYTES

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each of the distinct ``words``, using the cache."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._tokenised(misses)])
        if self._known_words.nbytes + self._known_ids.nbytes < _REMEMBERED_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _tokenised(self, words: pa.Array) -> pa.Array:
        """Tokenise chunks of concatenated words and recover word boundaries from token lengths."""
        word_offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, word_offsets[-1])
        is_chunk_end = ~_word_boundary_mask(data)[word_offsets]
        is_chunk_end[::_WORDS_PER_CALL] = True
        chunks = (
            _to_binary_array(data, word_offsets[is_chunk_end])
            .cast(pa.large_string())
            .to_pylist()
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([chunk])[0].ids for chunk in chunks), "<u4"
        )
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, side="right"
        )
        return _to_binary_array(ids, id_offsets)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries over the byte offsets 0 to ``len(data)``, inclusive."""
    before, after = data[:-1], data[1:]
    at_space = ((after == ord(" ")) | (after == ord("\n"))) & ~_MAY_END_SPACE[before]
    at_punctuation = ((after == ord(",")) | (after == ord("."))) & (
        before - ord("a") < 26
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = at_space | at_punctuation
    return is_boundary


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts)
    starts = (
        np.arange(len(doc_indices)) - (np.cumsum(counts) - counts)[doc_indices]
    ) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": _to_binary_array(ids, np.append(0, np.cumsum(lengths))).cast(
                pa.binary()
            ),
        }
    )
