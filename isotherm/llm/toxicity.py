"""Toxicity scoring based on the clauses matched by the abuse grammar.

A clause's weight is the strength of its abusive terms, scaled by the grammar's arc weights. Clauses
contribute independently (noisy-OR): a text with total weight ``w`` is toxic with probability ``1 - exp(-w)``.
A term is a word or a stem with a trailing ``*``. Training on labels adds terms and fits their strengths.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    desc,
    exp,
    explode_outer,
    flatten,
    lit,
    log,
    lower,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from isotherm.llm.abuse_grammar import (
    ABUSE,
    CLAUSE_ENDS,
    INSULT,
    STOP,
    VIOLENCE,
    WORD,
    WORD_CLASSES,
    AbuseGrammar,
)
from isotherm.llm.batches import map_texts
from isotherm.llm.samples import sample_labelled_texts
from isotherm.workspace import checkpoint

_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)*|["“”„«»,:.!?;]""")
_STEM_LENGTHS = (4, 5, 6, 7)
# In the untrained model, an insult or threat makes a text toxic only if it has a target.
_PRIOR_STRENGTHS = {INSULT: 0.7, VIOLENCE: 0.9}
# Pseudo-count for the prior strengths, measured in occurrences of a term in non-toxic texts.
_PRIOR_USES = 0.5
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
# About one of the tens of thousands of terms in a sample reaches this log-likelihood ratio by chance.
_EVEN_LOG_LIKELIHOOD_RATIO = 11.0
_MIN_ODDS_RATIO = 4.0
_MIN_STRENGTH = 0.05

_USES_TYPE = pa.list_(pa.struct({"term": pa.int32(), "weight": pa.float64()}))
_CLAUSES_TYPE = pa.list_(pa.struct({"clause": pa.string(), "weight": pa.float64()}))


def _lexicon_priors() -> dict[str, float]:
    return {
        word: _PRIOR_STRENGTHS[kind]
        for word, kind in WORD_CLASSES.items()
        if kind in _PRIOR_STRENGTHS
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier that defaults to the grammar's lexicon. ``background`` is every text's baseline weight."""

    strengths: Mapping[str, float] = field(default_factory=_lexicon_priors)
    background: float = 0.01
    grammar: AbuseGrammar = AbuseGrammar()

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_terms: int = 5000,
    ) -> "ToxicityModel":
        """Return a copy fitted to the ``toxic`` labels (0 or 1) of a sample of at most ``max_documents`` documents.

        The ``max_terms`` terms most strongly associated with toxic documents become candidate insults,
        and those that predict the labels are retained. Null labels are ignored. The model is returned
        unchanged unless both classes are present.
        """
        examples = checkpoint(
            sample_labelled_texts(docs, labels, "toxic", max_documents).distinct()
        )
        toxic_rate = examples.agg(avg("label")).first()[0]
        if not toxic_rate or toxic_rate == 1:
            return self

        prior = _find_candidate_terms(examples, toxic_rate, max_terms) | dict(
            self.strengths
        )
        candidate_model = replace(self, strengths=prior)
        term_weights = map_texts(
            col("text"),
            lambda: _Matcher(candidate_model).uses,
            "array<struct<term: int, weight: double>>",
        )
        training_rows = sorted(examples.select("label", term_weights).collect())
        *strengths, background = _fit_strengths(
            training_rows, np.array([*prior.values(), self.background])
        ).tolist()
        pruned_strengths = {
            term: strength
            for term, strength in zip(prior, strengths)
            if strength >= _MIN_STRENGTH
        }
        return replace(self, strengths=pruned_strengths, background=background)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets only the background weight."""
        return map_texts(text, lambda: _Matcher(self).scores, "double")

    def clauses(self, text: Column) -> Column:
        """Explain a score by returning each matched ``clause``, lowercased, with its ``weight``."""
        return map_texts(
            text,
            lambda: _Matcher(self).explanations,
            "array<struct<clause: string, weight: double>>",
        )


class _Clause(NamedTuple):
    words: list[str]
    term_weights: list[tuple[int, float]]


class _Matcher:
    """Runs the grammar only on lines that contain a term, since other lines cannot contain an abusive clause."""

    def __init__(self, model: ToxicityModel):
        self.background = model.background
        self.strengths = list(model.strengths.values())
        self.numbers = {term: term_id for term_id, term in enumerate(model.strengths)}
        self.transducer = model.grammar.transducer()
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in model.strengths:
            self.finder.add_word(term.removesuffix("*"))
        self.finder.make_automaton()

    def scores(self, texts: list[str]) -> pa.Array:
        weights = np.array(
            [
                self.background + sum(map(self._weight, self._clauses(text)))
                for text in texts
            ]
        )
        return pa.array(-np.expm1(-weights))

    def explanations(self, texts: list[str]) -> pa.Array:
        matches = [
            [
                (" ".join(clause.words), self._weight(clause))
                for clause in self._clauses(text)
            ]
            for text in texts
        ]
        return pa.array(matches, _CLAUSES_TYPE)

    def uses(self, texts: list[str]) -> pa.Array:
        """Sum the grammar weights by term for each text."""
        totals = [Counter() for _ in texts]
        for text, total in zip(texts, totals):
            for clause in self._clauses(text):
                for term, weight in clause.term_weights:
                    total[term] += weight
        return pa.array([list(total.items()) for total in totals], _USES_TYPE)

    def _weight(self, clause: _Clause) -> float:
        return sum(
            self.strengths[term] * weight for term, weight in clause.term_weights
        )

    def _clauses(self, text: str) -> Iterator[_Clause]:
        for line in filter(
            self._starts_a_term, text.lower().replace("’", "'").split("\n")
        ):
            tokens = _TOKEN.findall(line)
            terms = list(map(self._terms_of, tokens))
            symbols = [
                WORD_CLASSES.get(token, INSULT if term_ids else WORD)
                for token, term_ids in zip(tokens, terms)
            ]
            clause_start, matches = 0, []
            for index, arc in enumerate(self.transducer.path([*symbols, STOP])):
                if arc.output == ABUSE:
                    matches.extend((term, arc.weight) for term in terms[index])
                elif arc.output in CLAUSE_ENDS:
                    if matches:
                        yield _Clause(
                            tokens[clause_start:index],
                            [(term, weight * arc.weight) for term, weight in matches],
                        )
                    clause_start, matches = index + 1, []

    def _starts_a_term(self, line: str) -> bool:
        matches = self.finder.iter(line) if self.numbers else ()
        return any(
            end_index < length or not line[end_index - length].isalnum()
            for end_index, length in matches
        )

    def _terms_of(self, word: str) -> list[int]:
        stems = (f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word))
        return [self.numbers[term] for term in (word, *stems) if term in self.numbers]


def _find_candidate_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Find words and stems that are significantly overrepresented in toxic documents.

    Each maps to a prior strength that approaches that of a known insult as its log-likelihood ratio grows.
    """

    def extract_terms(word: Column) -> Column:
        stems = [
            when(F.length(word) >= n, concat(substring(word, 1, n), lit("*")))
            for n in _STEM_LENGTHS
        ]
        return array(word, *stems)

    def log_likelihood_ratio(count: Column, base_rate: float) -> Column:
        return when(
            count > 0,
            count * log(count / ((toxic_count + non_toxic_count) * base_rate)),
        ).otherwise(0.0)

    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*+"), 0)
    )
    terms = array_distinct(flatten(transform(words, extract_terms)))
    toxic_count = col("toxic")
    non_toxic_count = col("harmless")
    candidates = (
        examples.select("label", explode_outer(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("harmless"))
        .filter(
            toxic_count * (1 - toxic_rate)
            >= _MIN_ODDS_RATIO * non_toxic_count * toxic_rate
        )
        .select(
            "term",
            (
                log_likelihood_ratio(toxic_count, toxic_rate)
                + log_likelihood_ratio(non_toxic_count, 1 - toxic_rate)
            ).alias("evidence"),
        )
        .filter(
            col("term").isNotNull() & (col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
    )
    prior = _PRIOR_STRENGTHS[INSULT] / (
        1 + exp(_EVEN_LOG_LIKELIHOOD_RATIO - col("evidence"))
    )
    return dict(
        candidates.orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .select("term", prior)
        .collect()
    )


def _fit_strengths(
    training_rows: list[tuple[int, list[tuple[int, float]]]], prior: np.ndarray
) -> np.ndarray:
    """Fit term strengths by expectation-maximization until convergence. The last entry is the background weight.

    Responsibility for each toxic document is divided among its terms. A term that only co-occurs with
    more predictive terms receives less responsibility in each iteration, so its strength decays.
    """
    background = [(len(prior) - 1, 1.0)]
    entries = [
        (row, term, weight)
        for row, (_, term_weights) in enumerate(training_rows)
        for term, weight in term_weights + background
    ]
    rows, terms, weights = map(np.array, zip(*entries))
    smoothed_counts = np.bincount(terms, weights, len(prior)) + _PRIOR_USES
    is_toxic = np.array([label for label, _ in training_rows])[rows] > 0
    _, rows = np.unique(rows[is_toxic], return_inverse=True)
    terms = terms[is_toxic]
    weights = weights[is_toxic]

    strengths = np.maximum(prior, 0.1)
    log_posterior = -np.inf
    while True:
        totals = np.bincount(rows, weights * strengths[terms])
        probabilities = -np.expm1(-totals)
        log_prior = _PRIOR_USES * prior[prior > 0] @ np.log(strengths[prior > 0])
        prev_log_posterior = log_posterior
        log_posterior = (
            np.sum(np.log(probabilities) + totals)
            - smoothed_counts @ strengths
            + log_prior
        )
        if log_posterior - prev_log_posterior < 1e-3:
            return strengths
        expected_counts = strengths * np.bincount(
            terms, weights / probabilities[rows], len(prior)
        )
        strengths = (expected_counts + _PRIOR_USES * prior) / smoothed_counts
