import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.llm.attention import AttentionModel, AttentionSettings, fast_exp2
from lacuna.llm.language_model import attention_scores
from lacuna.llm.unigram import unigram_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, tokenize
from tests.support import values

END = 11
SMALL_MODEL_SETTINGS = AttentionSettings(
    dimensions=4, context=6, stride=4, symbols=9, classes=3
)


@pytest.fixture
def model() -> AttentionModel:
    """Return a tiny model with random weights."""
    model = AttentionModel(
        np.array([50, 0, 7, 7, 30, 2, 1, 90, 0, 4, 3, 20]), END, SMALL_MODEL_SETTINGS
    )
    model.state[0] = np.random.default_rng(0).normal(0, 0.7, model.state.shape[1])
    return model


def score(model: AttentionModel, *sequences) -> np.ndarray:
    return model.score(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]))


def next_id_probability(
    model: AttentionModel, context: list[int], target_id: int
) -> float:
    """Compute P(target_id | context) directly from the model's definition, as a single-token reference."""
    weights = model.weights(model.state[0].astype(float))
    embeddings = weights.embeddings[model.symbol_of[context]]
    attention = np.exp(
        embeddings @ np.tanh(embeddings[-1] @ weights.query)
        + weights.distance_bias[: len(context)][::-1]
    )
    hidden = np.tanh(
        embeddings[-1] + attention / attention.sum() @ embeddings @ weights.value
    )
    symbol = model.symbol_of[target_id]
    class_scores = model.class_prior * np.exp(weights.class_output @ hidden)
    symbol_scores = (
        model.symbol_prior
        * np.exp(weights.symbol_output @ hidden)
        * (model.class_of == model.class_of[symbol])
    )
    prob_given_symbol = np.exp(model.log_share[target_id])
    return (
        class_scores[model.class_of[symbol]]
        / class_scores.sum()
        * symbol_scores[symbol]
        / symbol_scores.sum()
        * prob_given_symbol
    )


def test_overlapping_windows_score_each_token_once_with_causal_context(model):
    sequences = [
        np.random.default_rng(size).integers(0, 12, size).tolist()
        for size in (1, 3, 4, 5, 23)
    ]
    expected = []
    for token_ids in sequences:
        padded_ids = [END] * 3 + token_ids
        probs = [
            next_id_probability(model, padded_ids[pos - pos % 4 : pos + 3], token)
            for pos, token in enumerate(token_ids)
        ]
        expected.append(np.log10(probs).sum())
    assert score(model, *sequences) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(("by_numpy", "tolerance"), [(False, 1e-6), (True, 1e-5)])
def test_fast_exp2_is_accurate_over_full_range(monkeypatch, by_numpy, tolerance):
    monkeypatch.setattr("lacuna.llm.attention._HAS_VECTOR_EXP", by_numpy)
    exponents = np.linspace(-120, 120, 100_001, dtype=np.float32)
    assert (
        np.abs(fast_exp2(exponents.copy()) / 2 ** exponents.astype(float) - 1).max()
        < tolerance
    )


def test_next_token_probabilities_sum_to_one(model):
    prefix = [7, 0, 8, 3, 3]
    extended_scores = score(model, *([*prefix, token] for token in range(12)))
    assert (10 ** (extended_scores - score(model, prefix))).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_gradient_matches_finite_differences(model):
    symbols = np.random.default_rng(1).integers(
        0, 9, (5, SMALL_MODEL_SETTINGS.context + 1)
    )
    gradient = model.gradient(symbols)[1]
    estimates = []
    for index, weight in enumerate(model.state[0].copy()):
        losses = []
        for step in (0.01, -0.01, 0):
            model.state[0, index] = weight + step
            losses.append(model.gradient(symbols)[0])
        estimates.append((losses[0] - losses[1]) / 0.02)
    assert gradient == pytest.approx(estimates, abs=0.01)


def test_attention_learns_dependencies_beyond_previous_token():
    # In each group of four tokens the third repeats the first; the second is constant, so it cannot predict the third.
    first_tokens = np.random.default_rng(2).integers(0, 8, 60_000)
    token_ids = np.column_stack(
        [
            first_tokens,
            np.full_like(first_tokens, 8),
            first_tokens,
            np.full_like(first_tokens, 9),
        ]
    ).ravel()
    model = AttentionModel(np.bincount(token_ids, minlength=END + 1), END)
    model.learn(token_ids[4000:])
    assert -score(model, token_ids[:4000])[0] / 1000 < 1.2 * math.log10(8)


def test_context_distinguishes_rarest_tokens_in_large_vocabulary():
    model = AttentionModel(np.repeat([50, 40, 0], [6000, 2, 10]), END)
    assert len(set(model.symbol_of[:6002])) == 6002
    context_ids = np.random.default_rng(4).integers(0, 2, 10_000)
    model.learn(np.column_stack([context_ids, 6000 + context_ids]).ravel())
    matched_score, swapped_score = score(model, [0, 6000, 1, 6001], [0, 6001, 1, 6000])
    assert matched_score > swapped_score + 1


def test_default_settings_give_every_token_at_least_half_a_window_of_context():
    model = AttentionModel(np.ones(END + 1), END)
    model.state[0] = np.random.default_rng(5).normal(0, 0.4, model.state.shape[1])
    token_ids = np.random.default_rng(6).integers(0, 12, 40).tolist()
    padded_ids = [END] * 9 + token_ids
    probs = [
        next_id_probability(model, padded_ids[pos - pos % 8 : pos + 9], token)
        for pos, token in enumerate(token_ids)
    ]
    assert score(model, token_ids) == pytest.approx([np.log10(probs).sum()], rel=1e-5)


def test_held_out_text_outscores_shuffled_words_regardless_of_partitioning(
    spark, vocabulary
):
    rng = np.random.default_rng(3)
    slots = [
        ["the", "a"],
        ["cat", "dog", "bird"],
        ["sees", "likes"],
        ["red", "blue"],
        ["fish", "rice", "milk"],
    ]
    texts = [" ".join(rng.choice(slot) for slot in slots * 40) for _ in range(400)]
    docs_df = documents(
        spark, enumerate([" ".join(rng.permutation(texts[0].split())), *texts])
    )
    round_robin_scores, hash_partitioned_scores = (
        values(
            attention_scores(
                df, F.col("doc_id") > 1, vocabulary, replica_tokens=20_000
            ),
            "score",
            order="doc_id",
        )
        for df in (docs_df.repartition(3), docs_df.repartition(7, "text"))
    )
    assert round_robin_scores == pytest.approx(hash_partitioned_scores, rel=1e-6)
    shuffled_score, natural_score, *_ = round_robin_scores
    optimal_score = -40 * math.log10(math.prod(map(len, slots)))
    assert (
        shuffled_score < 2 * natural_score and 1.3 * optimal_score < natural_score < 0
    )


@pytest.mark.parametrize("frequent_words", [0, 30, 10**6])
def test_unigram_scores_match_reference(spark, frequent_words):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "One ONE one x z"),
        (11, EDGE_CASE_ROWS[4][1] + " unseen"),
    ]
    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in (10, 11)
        for token in [*tokenize(text), None]
    )
    total, expected = train_counts.total(), {}
    for doc_id, text in rows:
        token_counts = [train_counts[token] for token in [*tokenize(text), None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in token_counts
        )
        expected[doc_id, text] = (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            round(base_score, 4),
        )
    scores_df = unigram_scores(
        documents(spark, rows),
        F.expr("(doc_id IN (10, 11)) IS NOT TRUE"),
        frequent_words,
    )
    actual = (
        scores_df.drop("text_hash")
        .withColumn("base_score", F.round("base_score", 4))
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(expected.values())


def test_scores_every_token_of_edge_case_rows(odd_docs, vocabulary, ids_of):
    rows = attention_scores(odd_docs, F.lit(True), vocabulary).collect()
    assert Counter((row.doc_id, row.n_subwords) for row in rows) == Counter(
        (doc_id, len(ids_of(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    first, second = (row.score for row in rows if row.doc_id == 5)
    assert first == pytest.approx(second, rel=1e-6)


def test_handles_empty_training_set_and_empty_input(odd_docs, no_docs, vocabulary):
    for row in attention_scores(odd_docs, F.lit(False), vocabulary).collect():
        assert row.score == pytest.approx(
            -row.n_subwords * math.log10(vocabulary.size + 1), rel=1e-4
        )
    assert set(values(unigram_scores(odd_docs, F.lit(False)), "base_score")) == {0}
    assert attention_scores(no_docs, F.lit(True), vocabulary).count() == 0
    assert unigram_scores(no_docs, F.lit(True)).count() == 0


def test_training_step_applies_adagrad_update_in_place(monkeypatch):
    model = AttentionModel(np.ones(30_000, int), end_id=0)
    gradient = (
        np.random.default_rng(0).normal(size=model.state.shape[1]).astype(np.float32)
    )
    squared_grad_sum = model.state[1] + gradient * gradient
    expected_weights = (
        model.state[0] - 0.2 * gradient / np.sqrt(squared_grad_sum)
    ).clip(-2.5, 2.5)
    monkeypatch.setattr(model, "gradient", lambda symbols: (0.0, gradient))
    tracemalloc.start()
    model.learn(np.arange(32))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (model.state == [expected_weights, squared_grad_sum]).all()
    assert peak_bytes < gradient.nbytes / 4
