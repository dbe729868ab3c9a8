import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lacuna.llm import toxicity
from lacuna.llm.text_cnn import CnnSettings, TextCnn, word_buckets
from lacuna.llm.toxicity import ToxicityModel, calibrate_thresholds
from lacuna.operators.joins import Lookup
from lacuna.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, random_text
from tests.support import collect_tuples, values

# Made-up words that stand in for insults.
INSULTS = ["grumblewort", "snarfle", "blorpish"]
DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"


def text_of(name: int) -> str:
    return f"{random_text(name, name % 50)} {INSULTS[name % 3] * (name % 4 == 0)} {random_text(name + 5000, 20)}"


@pytest.fixture(scope="module")
def corpus(spark):
    return create_literal_table(
        spark, [(doc_id, text_of(doc_id), "en") for doc_id in range(600)], DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    return create_literal_table(
        spark, [*rows, (0, 0), (1, None), (None, 1), (9999, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus, labels) -> ToxicityModel:
    return ToxicityModel.fit(corpus, labels)


def test_classifies_held_out_texts_correctly(model, corpus):
    rejected_df = model.score(corpus.filter("doc_id >= 400")).filter("rejected")
    assert sorted(values(rejected_df, "doc_id")) == list(range(400, 600, 4))


def test_score_uses_full_text_and_ignores_language(spark, model):
    long_text = random_text(1, 200_000)
    rows = [
        (1, long_text, "en"),
        (2, f"{long_text} SNARFLE!", "en"),
        (3, text_of(8), "fr"),
        (4, text_of(8), None),
    ]
    clean, toxic, french, unknown = values(
        model.score(create_literal_table(spark, rows, DOCS_SCHEMA)),
        "score",
        order="doc_id",
    )
    assert clean < toxic and toxic > 0.5 and french == pytest.approx(unknown, abs=1e-6)


def test_multi_word_filters_learn_word_order():
    texts = [
        f"{random_text(doc_id, 3)} {['good not', 'not good'][doc_id % 2]} {random_text(doc_id + 900, 3)}"
        for doc_id in range(500)
    ]
    buckets, offsets = word_buckets(pa.array(texts))
    is_toxic = np.arange(500) % 2 == 1
    network = TextCnn.fit(pa.chunked_array([texts[:400]]), is_toxic[:400])
    assert ((network.probabilities(buckets, offsets) > 0.5) == is_toxic)[400:].all()


def test_gradients_match_finite_differences():
    texts = pa.array(["alpha beta gamma delta", "delta gamma beta alpha", "beta"])
    buckets, offsets = word_buckets(texts)
    is_toxic = np.array([True, False, True])
    settings = CnnSettings(3, (1, 2), 2, epochs=0, min_steps=0)
    network = TextCnn.fit(pa.chunked_array([texts]), is_toxic, settings)
    params = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
        network.embeddings,
    ]
    for seed, param in enumerate(params):
        param[...] = np.random.default_rng(seed).normal(0, 0.5, param.shape)
    dense_grads, row_indices, row_grads = network.gradients(buckets, offsets, is_toxic)
    embedding_grads = np.zeros_like(network.embeddings)
    embedding_grads[row_indices] = row_grads
    for param, gradient in zip(params, [*dense_grads, embedding_grads]):
        for index, weight in np.ndenumerate(param.copy()):
            losses = []
            for step in (0.001, -0.001, 0):
                param[index] = weight + step
                losses.append(
                    -np.log(
                        np.abs(~is_toxic - network.probabilities(buckets, offsets))
                    ).sum()
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 0.002, abs=0.01
            )


def test_scores_are_near_constant_before_training_and_match_reference_after():
    texts = pa.array([*map(text_of, range(399)), random_text(0, 5_000)])
    is_toxic = np.arange(400) % 4 == 0
    buckets, offsets = word_buckets(texts)
    untrained = TextCnn.fit(
        pa.chunked_array([texts]), is_toxic, CnnSettings(epochs=0, min_steps=0)
    )
    assert np.ptp(untrained.probabilities(buckets, offsets)) < 0.05

    network = TextCnn.fit(pa.chunked_array([texts]), is_toxic, only=np.arange(300))
    expected = []
    embedding_by_bucket = dict(zip(network.buckets, network.embeddings[1:]))
    kernel_size = len(network.filters)
    for text_buckets in np.split(buckets, offsets[1:-1]):
        word_vectors = [
            sum(
                embedding_by_bucket.get(bucket, network.embeddings[0])
                for bucket in word
            )
            for word in text_buckets
        ]
        windows = (
            word_vectors[start : start + kernel_size]
            for start in range(len(word_vectors))
        )
        conv_outputs = [
            sum(map(np.matmul, network.filters, window)) for window in windows
        ]
        logit = (
            np.maximum(np.max(conv_outputs, axis=0) + network.filter_bias, 0)
            @ network.output
            + network.output_bias[0]
        )
        expected.append(1 / (1 + np.exp(-logit)))
    assert network.probabilities(buckets, offsets) == pytest.approx(expected, abs=1e-5)
    assert ((np.array(expected) > 0.5) == is_toxic)[300:399].all()


def test_calibrated_thresholds_minimize_error_per_language(spark, model, corpus):
    cases = [
        ("a", False, 0.05),
        ("a", True, 0.31),
        ("b", False, 0.71),
        ("b", True, 1.0),
        ("c", False, 0.1),
    ]
    cases += [
        ("d", False, 0.1),
        ("d", True, 0.9),
        (None, True, 0.2),
        (None, False, 0.1),
    ]
    scored_df = create_literal_table(
        spark,
        [*cases * 10, ("rare", False, 0.95)],
        "lang string, toxic boolean, score double",
    )
    assert collect_tuples(calibrate_thresholds(scored_df, prior_rows=0)) == [
        ("a", 0.3),
        ("b", 0.72),
        ("c", 0.5),
        ("d", 0.5),
        ("rare", 0.96),
    ]
    assert collect_tuples(calibrate_thresholds(scored_df, prior_rows=20)) == [
        ("a", 0.2),
        ("b", 0.72),
        ("c", 0.2),
        ("d", 0.2),
        ("rare", 0.2),
    ]
    strict_model = ToxicityModel(
        model.network,
        Lookup(
            create_literal_table(spark, [("en", 0.0)], "lang string, threshold double")
        ),
    )
    assert strict_model.accepted(corpus).count() == 0


def test_training_sample_respects_size_limits(corpus, labels, monkeypatch):
    sample_sizes = []
    original_sampler = toxicity._training_sample

    def record_sample_size(*args):
        sample_sizes.append(len((sample := original_sampler(*args)).texts))
        return sample

    monkeypatch.setattr(toxicity, "_training_sample", record_sample_size)
    ToxicityModel.fit(corpus, labels, max_texts=25)
    ToxicityModel.fit(corpus, labels, max_bytes=1000)
    assert sample_sizes[0] == 25 and 0 < sample_sizes[1] < 9


def test_scores_edge_case_rows_and_preserves_columns(model, odd_docs, any_size):
    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") > 3, "en"))
    scores = model.score(docs).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scores
    )
    assert len({round(row.score, 6) for row in scores if row.doc_id in (1, 2, 3)}) == 1
    accepted_df = model.accepted(docs)
    assert accepted_df.columns == docs.columns and accepted_df.count() == sum(
        not row.rejected for row in scores
    )


def test_model_fit_without_labels_accepts_all_documents(spark, corpus):
    untrained = ToxicityModel.fit(
        corpus.limit(0), create_literal_table(spark, [], LABELS_SCHEMA)
    )
    assert (
        untrained.accepted(corpus).count() == 600
        and untrained.score(corpus.limit(0)).count() == 0
    )
