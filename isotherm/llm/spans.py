"""Text spans returned by the PII and secret scanners.

``start`` and ``end`` are zero-based code point offsets, and ``end`` is exclusive. ``by_rule`` is true if
the span was detected by a fixed pattern and false if it was detected by a model.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    element_at,
    greatest,
    lit,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from isotherm.functions.columns import bind_once
from isotherm.llm.expressions import prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_rule: bool = False


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind.

    ``spans`` must be sorted by start offset. Returns null for null text.
    """

    def build_redacted_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        bound_spans = inputs["marked"]
        running_max_end = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= running_max_end[index],
                concat(slice_text(running_max_end[index], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(running_max_end, -1), size(characters))
        return concat(array_join(transform(bound_spans, render_segment), ""), suffix)

    def replace_spans(bound_spans: Column) -> Column:
        inputs = struct(
            split(text, "").alias("characters"),
            bound_spans.alias("marked"),
            prefix_scan(bound_spans["end"], greatest).alias("reach"),
        )
        return when(
            size(bound_spans) > 0, bind_once(inputs, build_redacted_text)
        ).otherwise(text)

    return bind_once(spans, replace_spans)
