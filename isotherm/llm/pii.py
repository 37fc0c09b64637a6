"""PII detection for email addresses, IP addresses, card numbers and phone numbers in text.

Strict patterns match the unambiguous cases. Loose patterns then generate many overlapping candidates, such
as a number without its country code, an obfuscated address or one of two adjacent card numbers. Boosted
trees score each by its format and context, and a calibrated threshold per kind selects the spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from isotherm.llm.batches import map_texts
from isotherm.llm.boosting import BoostedTrees
from isotherm.llm.logistic import fit_calibration, sigmoid
from isotherm.llm.pii_features import extract_features
from isotherm.llm.pii_patterns import KINDS, find_candidate_spans, find_strict_spans
from isotherm.llm.samples import sample
from isotherm.llm.spans import SPANS_ARROW_TYPE, SPANS_TYPE, Span

# One in this many annotated texts is held out from training for calibration.
_CALIBRATION_INTERVAL = 4


@dataclass(frozen=True)
class PersonalDataFinder:
    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, precision: float = 0.97, max_candidates: int = 40_000
    ) -> "PersonalDataFinder":
        """Train on at most ``max_candidates`` candidates sampled from rows of ``text`` and ground-truth ``spans``.

        Each kind gets the lowest threshold of at least 0.5 at which its candidates reach
        ``precision`` on held-out texts. A kind that never does falls back to the strict patterns,
        as do all kinds if there are no examples. Rows with a null ``text`` or ``spans`` are skipped.
        """
        annotated = (
            examples.select("text", "spans")
            .dropna()
            .selectExpr("*", "xxhash64(text) as text_hash")
        )
        candidates = annotated.mapInArrow(
            _label_candidates, "text_hash long, features binary, label boolean"
        )
        sampled = sample(candidates, max_candidates).toArrow()
        features, labels = (
            _to_feature_matrix(sampled["features"].to_pylist()),
            sampled["label"].to_numpy(),
        )
        is_holdout = sampled["text_hash"].to_numpy() % _CALIBRATION_INTERVAL == 0

        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        scores, labels, kinds = (
            trees.log_odds(features[is_holdout]),
            labels[is_holdout],
            features[is_holdout, 0],
        )
        slope, intercept = fit_calibration(scores, labels)
        probabilities = sigmoid(slope * scores + intercept)
        thresholds = {
            kind: _threshold_for_precision(
                probabilities[kinds == kind_index],
                labels[kinds == kind_index],
                precision,
            )
            for kind_index, kind in enumerate(KINDS)
        }
        return cls(trees, (slope, intercept), thresholds)

    def find(self, text: Column) -> Column:
        """Return the PII spans in the full text, sorted by start offset and then in ``KINDS`` order.

        Strict pattern matches are always included. Candidates are selected by descending probability,
        longest first on ties. A candidate that overlaps an already selected span is skipped, unless it
        only extends a strict match of the same kind. A null or empty text has no spans.
        """
        return map_texts(text, lambda: self._find, SPANS_TYPE)

    def _find(self, texts: list[str]) -> pa.Array:
        candidates = [list(find_candidate_spans(text)) for text in texts]
        features = _to_feature_matrix(
            [
                extract_features(text, span)
                for text, spans in zip(texts, candidates)
                for span in spans
            ]
        )
        slope, intercept = self.calibration
        probabilities = iter(
            sigmoid(slope * self.trees.log_odds(features) + intercept).tolist()
        )
        scored_spans = (
            zip(spans, islice(probabilities, len(spans))) for spans in candidates
        )
        return pa.array(list(map(self._select, texts, scored_spans)), SPANS_ARROW_TYPE)

    def _select(
        self, text: str, scored_spans: Iterator[tuple[Span, float]]
    ) -> list[Span]:
        spans = find_strict_spans(text)
        candidates = [
            (span, probability)
            for span, probability in scored_spans
            if probability >= self.thresholds[span.kind]
        ]
        span_by_position = (
            {
                position: span
                for span in spans
                for position in range(span.start, span.end)
            }
            if candidates
            else {}
        )
        for span, _ in sorted(
            candidates,
            key=lambda pair: (-round(pair[1], 1), pair[0].start - pair[0].end),
        ):
            positions = range(span.start, span.end)
            if all(
                _extends_rule_span(span, span_by_position[position])
                for position in positions
                if position in span_by_position
            ):
                spans.append(span)
                span_by_position.update(dict.fromkeys(positions, span))
        return sorted(
            spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
        )


def _extends_rule_span(span: Span, other: Span) -> bool:
    encloses = (
        span.start <= other.start and other.end <= span.end and span[:3] != other[:3]
    )
    return encloses and other.by_rule and other.kind == span.kind


def _to_feature_matrix(rows: list[bytes]) -> np.ndarray:
    num_features = len(extract_features("", Span(KINDS[0], 0, 0)))
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, num_features)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {"text_hash": pa.int64(), "features": pa.binary(), "label": pa.bool_()}
    )
    for batch in batches:
        rows = []
        for example in batch.to_pylist():
            text, true_spans = example["text"], {
                Span(span["kind"], span["start"], span["end"])
                for span in example["spans"]
            }
            rows.extend(
                (example["text_hash"], extract_features(text, span), span in true_spans)
                for span in find_candidate_spans(text)
            )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf
