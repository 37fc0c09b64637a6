"""Column expressions on texts and arrays, made of built-in functions only."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    concat,
    element_at,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from isotherm.functions.columns import any_of, bind_once


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return array_remove(split_on_whitespace(text), "")


def split_on_whitespace(text: Column) -> Column:
    """The words, with an empty one wherever white space is doubled or at an end."""
    # Looking for fixed characters, and splitting at one, is far quicker than doing so with a pattern.
    has_others = any_of(text.contains(space) for space in "\n\t\r\v\f")
    spaced = when(has_others, regexp_replace(text, r"[\t-\r]", " ")).otherwise(text)
    return split(spaced, " ")


def has_word(text: Column) -> Column:
    """Whether ``words`` would find any."""
    return text.rlike(r"\S")


def document_key() -> Column:
    """What tells one document from another even where ids are null or repeated: its id and a hash of its text."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def constant_array(values: Iterable[float | str], element_type: str) -> Column:
    """A long array of values without commas. It travels as one string, which the optimizer converts once."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Zero, followed by the result of combining it with the first one, two, three... of an array of integers.

    Appending to an array copies it, so the results are gathered in blocks of about the square root of their number.
    """

    def after(last: Column, block: Column) -> Column:
        results = aggregate(
            block,
            array(last),
            lambda done, number: array_append(
                done, combine(element_at(done, -1), number)
            ),
        )
        return F.slice(results, 2, size(block))

    def in_blocks(values: Column) -> Column:
        width = (sqrt(size(values)) + 1).cast("int")
        return aggregate(
            sequence(lit(1), size(values) + 1, width),
            array(lit(0)),
            lambda done, start: concat(
                done, after(element_at(done, -1), F.slice(values, start, width))
            ),
        )

    return bind_once(numbers, in_blocks)
