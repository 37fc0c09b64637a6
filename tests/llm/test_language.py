import numpy as np
import pytest

from isotherm.llm.language import (
    MAX_LANGUAGES,
    LanguageFilters,
    filter_by_language_score,
)
from tests.llm.corpus import (
    SYLLABLES,
    edge_case_rows,
    prose,
    table,
    evaluate_on_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, prose(seed, 400, lang), lang)
        for seed in range(100, 110)
        for lang in SYLLABLES
    ]
    return with_clashing_columns(
        table(
            spark, "documents", [*rows, *rows[:2], (1, None, "en"), (2, "words", None)]
        )
    )


@pytest.fixture(scope="module")
def filters(training):
    return LanguageFilters.fit(training)


def test_identifies_language_of_unseen_documents_from_full_text(spark, filters):
    mostly_german = prose(1, 50_000, "en") + " " + prose(1, 90_000, "de")
    texts = [
        prose(1, 12, "en"),
        prose(1, 12, "de").upper(),
        prose(1, 12, "ru"),
        mostly_german,
    ]
    predictions = evaluate_on_texts(spark, texts, filters.identify)
    assert [row.lang for row in predictions] == ["en", "de", "ru", "de"]
    assert (
        all(0.9 < row.score <= 1 for row in predictions[:3])
        and 0.5 < predictions[3].score < 0.9
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = evaluate_on_texts(
        spark, [None, "", " \n", "12 + 3 😀", "語"], filters.identify
    )
    assert predictions == [("und", 0)] * 4 + [("de", 0)]


def test_saturated_filter_false_positives_do_not_cause_misclassification(spark):
    letters = np.random.default_rng(0).choice(list("αβγδεζηθικλμνξοπρστυφχψω"), 6000)
    rows = [(1, "".join(letters), "el"), (2, prose(0, 40), "en")]
    saturated_model = LanguageFilters.fit(table(spark, "documents", rows), slot_bits=12)
    assert (
        saturated_model.false_positive_rates[0] > 0.99
        and saturated_model.false_positive_rates[1] < 0.02
    )
    larger_model = LanguageFilters.fit(table(spark, "documents", rows), slot_bits=14)
    (prediction,) = evaluate_on_texts(
        spark, [prose(0, 40) + " " + prose(0, 60, "ru")], larger_model.identify
    )
    assert (
        prediction.lang == "en"
        and prediction.score < larger_model.false_positive_rates[0]
    )


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_keeps_clean_documents_when_trained_on_duplicated_spam(spark, ending):
    clean_rows = [
        (seed, prose(seed, 60, lang), lang) for seed in range(30) for lang in SYLLABLES
    ]
    # Synthetic spam for this test.
    spam_rows = [
        (100 + n, "buy now " * 3000 + ending.format(n), "de") for n in range(100)
    ]
    skewed_model = LanguageFilters.fit(
        table(spark, "documents", clean_rows + spam_rows)
    )
    assert filter_by_language_score(
        table(spark, "documents", clean_rows), skewed_model
    ).count() == len(clean_rows)
    predictions = evaluate_on_texts(
        spark, [prose(seed, 60, "de") for seed in range(50, 60)], skewed_model.identify
    )
    assert all(row.lang == "de" and row.score > 0.9 for row in predictions)


def test_duplicate_texts_do_not_change_filters(spark):
    rows = [
        (1, prose(1, 60), "en"),
        (2, prose(2, 60), "en"),
        (3, prose(3, 60, "de") + prose(2, 9), "de"),
    ]
    baseline, with_duplicates = (
        LanguageFilters.fit(table(spark, "documents", rows + rows[:1] * n))
        for n in (0, 200)
    )
    assert np.array_equal(baseline.masks, with_duplicates.masks)


def test_retains_all_ngrams_for_large_alphabet_language(spark):
    code_points = np.random.default_rng(0).integers(0x4E00, 0x4E00 + 3000, (200, 500))
    rows = [
        (n, "".join(map(chr, text)), "zh") for n, text in enumerate(code_points)
    ] + [(200, prose(0, 400), "en")]
    docs = table(spark, "documents", rows)
    model = LanguageFilters.fit(docs)
    assert filter_by_language_score(docs, model).count() == len(rows)
    assert evaluate_on_texts(spark, [row[1] for row in rows], model.identify) == [
        (row[2], 1) for row in rows
    ]
    assert model.false_positive_rates.max() < 0.04


def test_text_quoted_in_another_language_is_not_misclassified(spark):
    rows = [
        (seed, prose(seed, 400, lang), lang)
        for seed in range(60)
        for lang in ("de", "en")
    ]
    model = LanguageFilters.fit(
        table(spark, "documents", [*rows, (99, prose(0, 400), "de")])
    )
    assert evaluate_on_texts(spark, [prose(0, 400)], model.identify) == [("en", 1)]


def test_supports_more_than_eight_languages_and_enforces_limit(spark):
    texts = [
        "".join(chr(0x4E00 + 10 * lang_index + offset) for offset in range(10))
        for lang_index in range(20)
    ]
    model = LanguageFilters.fit(
        table(spark, "documents", [(n, text, f"l{n}") for n, text in enumerate(texts)])
    )
    assert [row.lang for row in evaluate_on_texts(spark, texts, model.identify)] == [
        f"l{n}" for n in range(20)
    ]
    with pytest.raises(ValueError, match="more than"):
        LanguageFilters.fit(
            table(
                spark,
                "documents",
                [(n, "abc", str(n)) for n in range(MAX_LANGUAGES + 1)],
            )
        )


def test_language_filter_preserves_schema_and_identified_rows(spark, filters):
    docs = with_clashing_columns(table(spark, "documents", edge_case_rows()))
    filtered_df = filter_by_language_score(docs, filters)
    assert filtered_df.schema == docs.schema
    assert [row.doc_id for row in filtered_df.collect()] == [None, 4, 5, 5, 5, 6]
    assert filter_by_language_score(docs.limit(0), filters).count() == 0


def test_untrained_model_returns_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained = LanguageFilters.fit(table(spark, "documents", []))
    assert (
        evaluate_on_texts(spark, ["some words", None], untrained.identify)
        == [("und", 0)] * 2
    )
    assert (
        filter_by_language_score(
            table(spark, "documents", [(1, "word"), (2, "12"), (3, None)]), untrained
        ).count()
        == 1
    )
