"""Language identification using per-language Bloom filters of character n-grams.

The filters are bit-sliced: each slot holds one bit per language, so ANDing an n-gram's slots gives
all the languages that contain it. A text is assigned to the language that contains the largest
fraction of its n-grams, after correcting for the filter's false positive rate.

A language's full filter holds every n-gram seen in it, which in a large corpus includes a lot of quoted
foreign text. A second filter holds only its native n-grams, which count twice when choosing the language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
)

from isotherm.llm.batches import (
    TEXT_BATCH_BYTES,
    build_char_lookup,
    to_code_points,
    map_texts,
    iter_text_batches,
    mix_bits,
)
from isotherm.workspace import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_LENGTHS = (3, 4)
_NUM_HASHES = 3
# Double hashing: the low bits of a hash give the first slot, and the upper half gives the probe step.
_STEP_SHIFT = 26
# This many slots per n-gram gives a false positive rate of 3%.
_SLOTS_PER_NGRAM = 8
_MIN_SLOT_BITS = 18
_MAX_FILTER_BYTES = 1 << 30
# Bits reserved for a text's index within its batch, so that the hash and index pack into one long.
_TEXT_INDEX_BITS = 12
# An n-gram that is this many times more frequent in another language is treated as foreign.
_FOREIGN_RATIO = 20
_BATCHES_PER_AGGREGATION = 8
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: filter ``n`` is bit ``n % 8`` of ``masks[n // 8]``. Full filters precede native ones."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, slot_bits: int | None = None) -> "LanguageFilters":
        """Build filters from all n-grams of each ``text`` with a non-null ``lang``. Duplicate texts count once.

        Each filter has ``2 ** slot_bits`` slots, by default enough for the language with the most distinct
        n-grams. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages or over 1 GiB of filters.
        """
        if slot_bits is not None and slot_bits < 1:
            raise ValueError("slot_bits must be at least 1")
        labelled = _deduplicate_texts(docs.select("lang", "text").dropna())
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, ngram long, texts long"
        )
        counts = checkpoint(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("texts").alias("texts"))
        )
        by_language = counts.groupBy("lang").agg(
            count("*").alias("ngrams"), F.max("texts").alias("most_texts")
        )
        language_stats = sorted(by_language.limit(MAX_LANGUAGES + 1).collect())
        if len(language_stats) > MAX_LANGUAGES:
            raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages")
        if not language_stats:
            return cls((), np.zeros((0, 1), np.uint8), np.zeros(0))

        languages, ngram_counts, max_doc_freqs = zip(*language_stats)
        num_slots = 1 << (
            slot_bits
            or max(
                (_SLOTS_PER_NGRAM * max(ngram_counts) - 1).bit_length(), _MIN_SLOT_BITS
            )
        )
        return cls(
            languages,
            *_build_bloom_filters(
                _assign_ngrams_to_filters(counts, languages, max_doc_freqs),
                2 * len(languages),
                num_slots,
            ),
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang`` and ``score``, the estimated fraction of the text's n-grams in that language.

        Returns ``und`` with score 0 for null texts and texts without letters, and for every text if
        no languages were fitted. Ties resolve to the language that sorts first.
        """

        def build_identifier():
            return partial(
                self._identify, is_letter=build_char_lookup(np.strings.isalpha)
            )

        return map_texts(text, build_identifier, "struct<lang: string, score: double>")

    def _identify(self, texts: list[str], is_letter: np.ndarray) -> pa.Array:
        ngram_counts = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.masks), 8))
        for text_indices, hashes in _iter_ngram_hashes(texts, is_letter):
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
            probes = _slots(hashes, self.masks.shape[1])
            for plane, masks in enumerate(self.masks):
                match_masks = reduce(np.bitwise_and, map(masks.take, probes))
                mask_counts = np.bincount(
                    text_indices * 256 + match_masks, minlength=256 * len(texts)
                )
                hits[:, plane] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS

        fp_rates = self.false_positive_rates
        observed = (
            hits.reshape(len(texts), -1)[:, : len(fp_rates)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        corrected = np.clip(
            (observed - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
        )
        # Append a column of zeros for the undetermined language.
        scores, native_scores = (
            np.pad(half, ((0, 0), (0, 1))) for half in np.hsplit(corrected, 2)
        )
        best_indices = np.where(
            ngram_counts > 0,
            (scores + native_scores).argmax(axis=1),
            len(self.languages),
        )
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
            best_indices
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, scores[np.arange(len(texts)), best_indices]],
            ["lang", "score"],
        )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose text is identified as a fitted language with at least ``min_score``, preserving all columns.

    Null texts and texts without letters are dropped. If no languages were fitted, all other rows are kept.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = filters.identify(col("text"))
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing the full text only for rows that share a hash."""
    hashed = labelled.withColumn("hash", xxhash64("lang", "text"))
    duplicate_hashes = checkpoint(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    deduplicated = hashed.join(duplicate_hashes, "hash", "left_semi").distinct()
    return (
        hashed.join(duplicate_hashes, "hash", "left_anti")
        .union(deduplicated)
        .drop("hash")
    )


def _assign_ngrams_to_filters(
    counts: DataFrame, languages: tuple[str, ...], max_doc_freqs: tuple[int, ...]
) -> DataFrame:
    """Pair each ``ngram`` with the index (``number``) of every filter it belongs in."""
    language_index = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    # Normalize by the language's most frequent n-gram so that very long texts do not dilute the frequencies.
    relative_freq = col("texts") / lit(list(map(float, max_doc_freqs)))[language_index]
    is_native = col("share") * _FOREIGN_RATIO >= F.max("share").over(
        Window.partitionBy("ngram")
    )
    filter_indices = when(
        col("is_own"), array("number", col("number") + len(languages))
    ).otherwise(array("number"))
    return (
        counts.select(
            "ngram", language_index.alias("number"), relative_freq.alias("share")
        )
        .withColumn("is_own", is_native)
        .select("ngram", explode(filter_indices).alias("number"))
    )


def _build_bloom_filters(
    assignments: DataFrame, num_filters: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the masks and false positive rates. Executors set the bits, so only packed 64-bit words are collected."""
    num_planes = -(-num_filters // 8)
    if num_planes * num_slots > _MAX_FILTER_BYTES:
        raise ValueError(
            f"The filters need {num_planes * num_slots} bytes; set fewer slot_bits to accept more false positives"
        )
    step = shiftright("ngram", _STEP_SHIFT).bitwiseOR(1)
    slots = array(
        *[
            (col("ngram") + probe * step).bitwiseAND(num_slots - 1)
            for probe in range(_NUM_HASHES)
        ]
    )
    nonzero_words = (
        assignments.select("number", explode(slots).alias("slot"))
        .groupBy("number", shiftright("slot", 6).cast("int").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) as bits"))
        .toArrow()
    )
    masks = np.zeros((num_planes, num_slots), np.uint8)
    fp_rates = np.zeros(num_filters)
    for filter_index in range(num_filters):
        filter_rows = nonzero_words.filter(pc.field("number") == filter_index)
        words = np.zeros(-(-num_slots // 64), "<i8")
        words[filter_rows["word"].to_numpy()] = filter_rows["bits"].to_numpy()
        bits = np.unpackbits(words.view(np.uint8), count=num_slots, bitorder="little")
        masks[filter_index // 8] |= bits << (filter_index % 8)
        fp_rates[filter_index] = bits.mean() ** _NUM_HASHES
    return masks, fp_rates


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies (``texts``) per n-gram, so that repetitive texts get no extra weight."""
    is_letter = build_char_lookup(np.strings.isalpha)
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            hashes = (
                _distinct_ngrams_per_text(text_batch, is_letter)
                for text_batch in iter_text_batches(texts)
            )
            while hash_batches := list(islice(hashes, _BATCHES_PER_AGGREGATION)):
                ngrams, counts = np.unique(
                    np.concatenate(hash_batches), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "texts": counts,
                    }
                )


def _distinct_ngrams_per_text(texts: list[str], is_letter: np.ndarray) -> np.ndarray:
    blocks = (
        hashes << _TEXT_INDEX_BITS | text_indices
        for text_indices, hashes in _iter_ngram_hashes(texts, is_letter)
    )
    pairs = np.concatenate([np.zeros(0, np.int64), *blocks])
    pairs.sort()
    return np.append(pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]) >> _TEXT_INDEX_BITS


def _iter_ngram_hashes(
    texts: list[str], is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of text indices and n-gram hashes, ignoring case and collapsing non-letter runs to one separator."""
    code_points, text_indices = to_code_points([text.lower() for text in texts])
    letter_mask = is_letter[code_points]
    keep_mask = np.concatenate(
        [
            [True],
            letter_mask[1:]
            | letter_mask[:-1]
            | (text_indices[1:] != text_indices[:-1]),
        ]
    )
    code_points = (code_points * letter_mask)[keep_mask]
    text_indices = text_indices[keep_mask]
    max_length = max(_NGRAM_LENGTHS)
    for start in range(0, len(code_points), TEXT_BATCH_BYTES):
        block = slice(start, start + TEXT_BATCH_BYTES + max_length - 1)
        symbols = code_points[block].astype(np.uint64) + 1
        block_text_indices = text_indices[block]
        hashes = symbols
        for length in range(2, max_length + 1):
            hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + symbols[length - 1 :]
            if length in _NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(
                    (
                        block_text_indices[: len(hashes)]
                        == block_text_indices[length - 1 :]
                    )[:TEXT_BATCH_BYTES]
                )
                yield block_text_indices[valid_starts], (
                    mix_bits(hashes[valid_starts]) >> (_TEXT_INDEX_BITS + 1)
                ).view(np.int64)


def _slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    step = hashes >> _STEP_SHIFT | 1
    return [(hashes + probe * step) & (num_slots - 1) for probe in range(_NUM_HASHES)]
