import numpy as np
import pytest

from isotherm.llm.quality_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    QualityNetwork,
    Weights,
    chunks_of,
    initial_weights,
    loss_and_gradients,
)
from tests.llm.corpus import (
    edge_case_rows,
    prose,
    table,
    evaluate_on_texts,
    with_clashing_columns,
)


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted text for testing."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.mark.parametrize("size", [CHUNK_BYTES, CHUNK_BYTES + 1, 252, 253, 1000])
def test_chunks_cover_every_sliding_window(size):
    text = prose(0, 400)[:size]
    chunks = [chunk.tobytes().decode() for chunk in chunks_of(text)]
    windows = (
        text[start : start + FILTER_BYTES] for start in range(size - FILTER_BYTES + 1)
    )
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(layer + rng.normal(0, 0.1, layer.shape) for layer in initial_weights(rng))
    )
    batch = rng.integers(256, size=(3, 2, CHUNK_BYTES)).astype(np.uint8), np.array(
        [0, 1, 1]
    )
    loss, gradients = loss_and_gradients(weights, *batch)
    for name, layer in weights._asdict().items():
        step = rng.normal(0, 1e-8, layer.shape)
        perturbed_loss, _ = loss_and_gradients(
            weights._replace(**{name: layer + step}), *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            np.sum(getattr(gradients, name) * step), rel=1e-3, abs=1e-14
        )


def test_score_reflects_full_text(spark):
    rows = [(100 + n, (prose if n % 2 else junk)(n, 60)) for n in range(60)]
    labels = table(
        spark,
        "labels",
        [(100 + n, n % 2) for n in range(60)] + [(1, 0), (5, 1), (6, 1), (8, None)],
    )
    docs = with_clashing_columns(table(spark, "documents", rows + edge_case_rows()))
    network = QualityNetwork.fit(docs, with_clashing_columns(labels), steps=80)

    junk_with_clean_prefix = prose(70, 2000) + junk(71, 60_000)
    texts = [prose(72, 50), junk(73, 50), junk_with_clean_prefix, None, ""]
    clean_score, junk_score, mixed_score, null_score, empty_score = evaluate_on_texts(
        spark, texts, network.score
    )
    assert (
        0.9 < clean_score <= 1
        and 0 <= junk_score < 0.1
        and mixed_score < 0.1
        and 0 <= empty_score <= 1
    )
    assert null_score == pytest.approx(empty_score)


def test_untrained_network_scores_one_half(spark):
    network = QualityNetwork.fit(
        table(spark, "documents", []), table(spark, "labels", [])
    )
    assert evaluate_on_texts(spark, ["text", None], network.score) == [0.5, 0.5]
