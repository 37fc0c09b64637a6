"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item has a very low Jaccard similarity with a long document that contains it, so no single
signature length works for all sizes. Items and documents are therefore partitioned by shingle count,
in powers of two. Signatures are bottom-k MinHash: a text's k smallest shingle hashes. For each pair
of partitions, k is just large enough that a contained item shares a hash with the document's
signature. Every candidate is then verified against the exact word shingles.

The benchmark items are the query set. They are sent to the executors in blocks of bounded size, so
the corpus is never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from isotherm.llm.batches import (
    build_char_lookup,
    to_code_points,
    map_texts,
    iter_text_batches,
    mix_bits,
)
from isotherm.workspace import checkpoint

_WORD = re.compile(r"[^\W_]+")
_MATCHES_TYPE = "array<struct<item_id: long, shared_shingles: int, item_shingles: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("shared_shingles", pa.int32()),
            ("item_shingles", pa.int32()),
        ]
    )
)
_ITEM_OVERHEAD_CHARS = 32


@dataclass(frozen=True)
class ContainmentSearch:
    """Find documents that contain at least ``min_containment`` of a benchmark item's distinct shingles.

    Words are lowercased runs of letters and digits. An item with fewer than ``shingle_words``
    words must match in full. Null texts and texts without words never match. ``miss_rate`` bounds
    the false-negative probability for a contained item; at zero, the search is exact. A block of
    items holds at most ``block_chars`` characters, or a single longer item.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6
    block_chars: int = 16_000_000

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment`` for each match.

        Either input may be empty, and extra columns are ignored. Null ids are preserved. Duplicate
        documents each produce their own matches, while items are deduplicated.
        """
        match_dfs = [
            checkpoint(docs.select("doc_id", inline(self._contained(block))))
            for block in self._blocks(items)
        ]
        containment = col("shared_shingles") / col("item_shingles")
        return reduce(DataFrame.unionByName, match_dfs).withColumn(
            "containment", containment
        )

    def drop_contaminated(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop documents that contain any benchmark item, preserving all columns."""
        for block_idx, block in enumerate(self._blocks(items)):
            # Checkpoint between blocks so that a task never holds more than one block.
            docs = checkpoint(docs) if block_idx else docs
            docs = docs.filter(F.size(self._contained(block)) == 0)
        return docs

    def signature_length(self, document_size: int, item_size: int) -> int:
        """Return the document's bottom-k signature length for finding items of at least ``item_size`` shingles.

        Hashing orders a document's shingles randomly, so all ``s`` shared shingles fall outside the
        smallest ``k`` of ``n`` with a probability of at most ``(1 - k / n) ** s``.
        """
        upper_bound = 1 << max(document_size - 1, 0).bit_length()
        return math.ceil(
            upper_bound * (1 - self.miss_rate ** (1 / self.shingles_needed(item_size)))
        )

    def shingles_needed(self, item_size: int) -> int:
        """Return the minimum number of shared shingles needed to match an item with ``item_size`` shingles."""
        return max(math.ceil(round(self.min_containment * item_size, 9)), 1)

    def _blocks(self, items: DataFrame) -> Iterator[list[tuple[int, str]]]:
        block, num_chars = [], 0
        for item_id, text in (
            items.select("item_id", "text")
            .dropna(subset="text")
            .distinct()
            .toLocalIterator()
        ):
            if block and num_chars + len(text) > self.block_chars:
                yield block
                block, num_chars = [], 0
            block.append((item_id, text))
            num_chars += len(text) + _ITEM_OVERHEAD_CHARS
        yield block

    def _contained(self, block: list[tuple[int, str]]) -> Column:
        index = _ItemIndex(self, block)

        def make_search_fn():
            return partial(index.search, in_word=build_char_lookup(np.strings.isalnum))

        return map_texts(col("text"), make_search_fn, _MATCHES_TYPE)


class _SizePartition:
    """Inverted index from signature hashes to item indices for one size partition."""

    def __init__(self, signatures: dict[int, np.ndarray]):
        hashes = np.concatenate(list(signatures.values()))
        sort_order = hashes.argsort()
        self.values = hashes[sort_order]
        self.items = np.repeat(list(signatures), list(map(len, signatures.values())))[
            sort_order
        ]
        # A sparse bitmap keyed by the low hash bits filters out most of a signature before the binary search.
        self.occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        self.occupied[self._slots(hashes)] = True

    def candidates(self, signature: np.ndarray) -> Iterator[int]:
        """Yield the indices of items that share a hash with a document's signature."""
        probe_hashes = signature[self.occupied[self._slots(signature)]]
        starts = self.values.searchsorted(probe_hashes)
        ends = self.values.searchsorted(probe_hashes, "right")
        for match_idx in np.flatnonzero(starts < ends):
            yield from self.items[starts[match_idx] : ends[match_idx]].tolist()

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.occupied) - 1)


class _ItemIndex:
    """Search index for a block of items, partitioned by shingle width and by the lower bound of their size."""

    def __init__(self, settings: ContainmentSearch, items: list[tuple[int, str]]):
        self.settings, self.items = settings, items
        indices_by_width = defaultdict(list)
        for item_idx, (_, text) in enumerate(items):
            if width := min(settings.shingle_words, len(_WORD.findall(text.lower()))):
                indices_by_width[width].append(item_idx)
        self.partitions = {
            width: self._partition(indices, width)
            for width, indices in indices_by_width.items()
        }

    def search(self, texts: list[str], in_word: np.ndarray) -> pa.Array:
        """Return the list of verified matches for each text."""
        matches = [[] for _ in texts]
        for width, partitions in self.partitions.items():
            for text, hashes, text_matches in zip(
                texts, _sorted_shingle_hashes(texts, width, in_word), matches
            ):
                candidates = set()
                for item_size, partition in partitions.items():
                    signature = hashes[
                        : self.settings.signature_length(len(hashes), item_size)
                    ]
                    candidates.update(partition.candidates(signature))
                if candidates:
                    text_matches.extend(self._verified(text, sorted(candidates), width))
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _partition(
        self, item_indices: list[int], width: int
    ) -> dict[int, _SizePartition]:
        in_word = build_char_lookup(np.strings.isalnum)
        texts = pa.array([self.items[item_idx][1] for item_idx in item_indices])
        item_hashes = (
            hashes
            for batch in iter_text_batches(texts)
            for hashes in _sorted_shingle_hashes(batch, width, in_word)
        )
        signatures_by_size = defaultdict(dict)
        for item_idx, hashes in zip(item_indices, item_hashes):
            # Prefix filtering: a document that contains the item must have at least one of these hashes.
            prefix_length = len(hashes) - self.settings.shingles_needed(len(hashes)) + 1
            signatures_by_size[1 << (len(hashes).bit_length() - 1)][item_idx] = hashes[
                :prefix_length
            ].copy()
        return {
            size: _SizePartition(signatures)
            for size, signatures in signatures_by_size.items()
        }

    def _verified(
        self, text: str, candidates: list[int], width: int
    ) -> Iterator[tuple[int, int, int]]:
        doc_shingles = _extract_shingles(text, width)
        for item_id, item_text in map(self.items.__getitem__, candidates):
            item_shingles = _extract_shingles(item_text, width)
            if (
                num_shared := len(item_shingles & doc_shingles)
            ) >= self.settings.shingles_needed(len(item_shingles)):
                yield item_id, num_shared, len(item_shingles)


def _extract_shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = _WORD.findall(text.lower())
    return set(zip(*(words[offset:] for offset in range(width))))


def _sorted_shingle_hashes(
    texts: Sequence[str], width: int, in_word: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    word_hashes, text_indices = _hash_words(texts, in_word)
    shingle_hashes = word_hashes
    for offset in range(1, width):
        shingle_hashes = shingle_hashes[:-1] * 0x9E3779B97F4A7C15 + word_hashes[offset:]
    valid_starts = np.flatnonzero(
        text_indices[: len(shingle_hashes)] == text_indices[width - 1 :]
    )
    for hashes in np.split(
        mix_bits(shingle_hashes[valid_starts]),
        text_indices[valid_starts].searchsorted(np.arange(1, len(texts))),
    ):
        hashes.sort()
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _hash_words(
    texts: Sequence[str], in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word. Each character is weighted by its position in the word."""
    code_points, text_indices = to_code_points([text.lower() for text in texts])
    word_mask = in_word[code_points]
    starts, ends = (
        (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = ends - starts
    word_offsets = np.cumsum(lengths) - lengths
    weights = mix_bits(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    positions = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)
    return (
        mix_bits(
            np.add.reduceat(weights[positions] * code_points[word_mask], word_offsets)
        ),
        text_indices[starts],
    )
