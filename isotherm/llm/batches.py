"""Working on texts with NumPy inside tasks, a small portion at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

TEXT_BATCH_BYTES = 1 << 18

# Every text counts as at least this long, which also bounds the number of texts in a portion.
_ROW_OVERHEAD_BYTES = 128


def iter_array_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in order, in arrays of about ``size`` bytes. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    portion = np.cumsum(np.maximum(sizes, _ROW_OVERHEAD_BYTES), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``PORTION_BYTES``. No text is cut."""
    for portion in iter_array_slices(texts, TEXT_BATCH_BYTES):
        yield [text or "" for text in portion.to_pylist()]


def map_texts(
    text: Column,
    prepare: Callable[[], Callable[[list[str]], pa.Array]],
    result_type: str,
) -> Column:
    """One value per text. Each task calls ``prepare`` once, and applies what it returns to every portion."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            yield from map(function, iter_text_batches(batch))

    return arrow_udf(apply, result_type)(text)


def build_char_lookup(test: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The outcome of a NumPy string test, such as ``np.strings.isalpha``, for every code point."""
    return test(np.arange(0x110000, dtype=np.uint32).view("U1"))


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each text between two spaces, and the number of the text that each is from."""
    points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    return points, np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed evenly. Different values stay different."""
    # The constants of the SplitMix64 generator.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
