"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from isotherm.llm.batches import build_char_lookup, iter_text_batches, iter_array_slices

# Token ids are stored in binary columns as little-endian uint32.
TOKEN_TYPE = np.dtype("<u4")

_PIECES_TYPE = "doc_id long, piece int, start long, length long, token_ids binary"
_PIECES_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
# Each slice of texts scans the whole word cache, so a slice should not be much smaller than the cache.
_SLICE_BYTES = 1 << 22
_MAX_CACHED_BYTES = 1 << 23
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_PHRASE = 200


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to every document, so null or empty text yields only that token.
    Documents longer than ``max_tokens`` are split into full-size chunks, with any remainder in the
    first chunk. ``start`` is the chunk's token offset within the document. Every row is tokenized,
    including those with null or duplicate ids, and other columns are ignored.

    ``tokenizer_file`` is in the ``tokenizers`` library's format and only needs to exist on the driver.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize_partition = partial(
        _tokenize_batches, definition=definition, max_tokens=max_tokens, end_id=end_id
    )
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECES_TYPE
    )


class _Encoder:
    """Encodes texts as packed token ids, caching them per word if tokens cannot cross word boundaries."""

    def __init__(self, definition: str):
        # Each task has one core. The library's threads and their caches would also outlive it and accumulate in the worker.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_words(json.loads(definition))
        self.known = self.known_ids = pa.array([], pa.large_binary())
        if self.by_word:
            self.token_bytes = _token_byte_lengths(self.tokenizer)
            self.word_ends = _WordBoundaries(
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids. Words stay in Arrow, as a Python object per word costs more than tokenizing."""
        if not self.by_word:
            return self._encode_each(texts)

        data, text_offsets = _to_bytes_and_offsets(texts.fill_null(""))
        is_boundary = self.word_ends.mark(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        ids, id_offsets = _to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return _from_bytes_and_offsets(
            ids, id_offsets[word_offsets.searchsorted(text_offsets)]
        ).to_pylist()

    def _encode_each(self, texts: pa.Array) -> list[bytes]:
        return [
            np.array(encoding.ids, TOKEN_TYPE).tobytes()
            for batch in iter_text_batches(texts)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words. Cache misses are encoded, then cached up to the size limits."""
        matches = pc.index_in(self.known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(cache_misses)
        )
        cached_words = pa.concat_arrays([self.known, cache_misses])
        cached_ids = pa.concat_arrays(
            [self.known_ids, self._encode_words(cache_misses)]
        )
        # Frequent words tend to be cached early, so evict the newest entries.
        cache_size = min(
            _MAX_CACHED_WORDS,
            _to_bytes_and_offsets(cached_words)[1].searchsorted(
                _MAX_CACHED_BYTES, "right"
            )
            - 1,
        )
        self.known, self.known_ids = cached_words[:cache_size], cached_ids[:cache_size]
        return cached_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. For speed, encode whole phrases and split them using token byte lengths."""
        data, word_offsets = _to_bytes_and_offsets(words)
        # End the phrase wherever a token could span two adjacent words.
        is_phrase_boundary = ~self.word_ends.mark(data)[word_offsets]
        is_phrase_boundary[::_WORDS_PER_PHRASE] = True
        phrases = _from_bytes_and_offsets(data, word_offsets[is_phrase_boundary]).cast(
            pa.large_string()
        )
        ids = np.frombuffer(b"".join(self._encode_each(phrases)), TOKEN_TYPE)
        return _from_bytes_and_offsets(
            ids,
            self.token_bytes[ids].cumsum().searchsorted(word_offsets, "right")
            * TOKEN_TYPE.itemsize,
        )


class _WordBoundaries:
    """Finds offsets in UTF-8 text where a byte-level tokenizer starts a new token regardless of context.

    A boundary occurs before ASCII whitespace that follows non-whitespace, and before ASCII punctuation that
    follows an ASCII letter or digit, unless that punctuation appears in one of the ``added_tokens``.
    """

    def __init__(self, added_tokens: Iterable[str]):
        spaces = [
            chr(code_point).encode()
            for code_point in np.flatnonzero(build_char_lookup(np.strings.isspace))
        ]
        self.wide_space_endings = [
            int.from_bytes(space[-2:]) for space in spaces if len(space) > 1
        ]
        # A boundary separates two bytes if ``before[first] & after[second]`` is nonzero.
        space_flag, punctuation_flag = 1, 2
        self.before = np.full(256, space_flag, np.uint8)
        self.after = np.zeros(256, np.uint8)
        self.before[[ord(space) for space in spaces if len(space) == 1]] = 0
        self.before[
            list(map(ord, string.ascii_letters + string.digits))
        ] |= punctuation_flag
        self.after[list(map(ord, string.whitespace))] = space_flag
        self.after[
            list(map(ord, set(string.punctuation).difference(*added_tokens)))
        ] = punctuation_flag

    def mark(self, data: np.ndarray) -> np.ndarray:
        """Return a boundary mask for offsets 0 through ``len(data)``. The first and last entries are always false."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.before[data[:-1]] & self.after[data[1:]]
        multibyte_ends = np.flatnonzero(is_boundary[1:] & (data > 127))
        is_boundary[multibyte_ends + 1] = ~np.isin(
            data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends],
            self.wide_space_endings,
        )
        return is_boundary


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return token lengths in bytes, indexed by token id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _splits_at_words(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never cross word boundaries."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(definition.value)
    eos_bytes = np.array(end_id, TOKEN_TYPE).tobytes()
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_array_slices(batch["text"], _SLICE_BYTES):
            chunks = []
            for encoded, doc_id in zip(encoder.encode(texts), doc_ids):
                ids = np.frombuffer(encoded + eos_bytes, TOKEN_TYPE)
                for chunk_index, end in enumerate(
                    range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
                ):
                    start = max(end - max_tokens, 0)
                    chunks.append(
                        (
                            doc_id,
                            chunk_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, _PIECES_ARROW_TYPE))
