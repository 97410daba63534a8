import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lotledger.llm import queries, text_cnn, toxicity
from lotledger.llm.language import LanguageTrainingConfig
from lotledger.llm.text_cnn import NetworkTrainingConfig, TextNetwork
from lotledger.llm.toxicity import (
    ToxicityTrainingConfig,
    calibrate,
    score_toxicity,
    train_toxicity_model,
)
from lotledger.llm.training import SampleLimits, sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_gradient,
    make_corpus_df,
    get_holdout_outcomes,
    make_text,
)

# Insults made up for the test.
INSULTS = {"north": "blockwit", "east": "жужжец"}


def make_document(seed, language, toxic):
    return " ".join(
        [
            make_text(seed % 40, seed, language),
            INSULTS[language] * toxic,
            make_text(20, seed + 7, language),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_document(n, lang, n % 4 == 0), int(n % 4 == 0), lang)
        for n in range(300)
        for lang in INSULTS
    ]
    config = ToxicityTrainingConfig(
        network=NetworkTrainingConfig(bits=16, steps=150),
        language=LanguageTrainingConfig(steps=500),
    )
    examples = spark.createDataFrame(
        [*rows, (None, 0, None), ("x", None, None)],
        "text string, label int, lang string",
    )
    return train_toxicity_model(examples, config)


def make_random_network():
    rng = np.random.default_rng(0)
    template = text_cnn._init_network(
        NetworkTrainingConfig(bits=5, dimensions=2, filters=2), rng
    )
    parameters = {
        name: rng.normal(0, 0.4, value.shape)
        for name, value in template.parameters.items()
    }
    parameters["filters"] *= template.reach
    return TextNetwork(
        rng.normal(0, 0.4, template.embeddings.shape), template.reach, parameters
    )


def test_gradients_match_finite_differences():
    network = make_random_network()
    text = make_text(9, 1).encode()
    parameter_grads, row_indices, row_grads = network.gradients(
        network.rows_of(text), 1
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss():
        network.parameters["filters"] *= network.reach
        return np.logaddexp(0, -network.logit(text))

    assert_gradient(compute_loss, network.embeddings, embedding_grads)
    for name, gradient in parameter_grads.items():
        assert_gradient(compute_loss, network.parameters[name], gradient)


def test_logit_is_independent_of_chunk_size(monkeypatch):
    network = make_random_network()
    text = make_text(50, 2).encode()
    unchunked_logit = network.logit(text)
    monkeypatch.setattr(text_cnn, "_SLAB_WORDS", 1)
    assert network.logit(text) == pytest.approx(unchunked_logit)


def test_network_distinguishes_repeated_insults_from_single_occurrence():
    def make_example(seed, num_insults):
        return " blockwit ".join(
            make_text(8, f"{seed} {part}") for part in range(num_insults + 1)
        ).encode()

    counts = [(0, 0, 0, 1, 3)[n % 5] for n in range(500)]
    texts = [make_example(*args) for args in enumerate(counts)]
    labels = [int(count == 3) for count in counts]
    network = text_cnn.fit_network(
        texts, labels, NetworkTrainingConfig(bits=16), seed=0
    )
    assert all(
        network.logit(make_example(n, 1)) < 0 < network.logit(make_example(n, 3))
        for n in range(1000, 1020)
    )


def test_calibrates_per_language_thresholds():
    true_thresholds = {"north": -1.0, "south": 2.0}
    logits = np.arange(-5, 6, 0.5)
    bins = [
        (lang, x, 1000, round(1000 * sigmoid(2 * (x - true_thresholds[lang]))))
        for lang in true_thresholds
        for x in logits
    ]
    thresholds = calibrate([*bins, ("rare", 9.0, 1, 1)])
    assert thresholds.slope == pytest.approx(2, abs=0.05)
    assert thresholds.by_language == pytest.approx(
        true_thresholds | {"rare": thresholds.common}, abs=0.05
    )


def test_threshold_calibration_uses_all_examples_outside_training_sample(
    spark, monkeypatch
):
    captured_bins = []
    monkeypatch.setattr(
        toxicity,
        "calibrate",
        lambda bins: captured_bins.extend(bins) or calibrate(bins),
    )
    rows = [
        (make_document(n, "north", n % 4 == 0), int(n % 4 == 0), None)
        for n in range(400)
    ]
    config = ToxicityTrainingConfig(
        SampleLimits(100, 1 << 20), NetworkTrainingConfig(bits=10, steps=5)
    )
    train_toxicity_model(
        spark.createDataFrame(rows, "text string, label int, lang string"), config
    )
    assert np.sum([counts for _, _, *counts in captured_bins], axis=0) == pytest.approx(
        [300, 75]
    )


def test_predicts_toxicity_and_language_for_unseen_texts(model):
    for lang in INSULTS:
        predictions = [
            model.predict(make_document(n, lang, n % 2).encode())
            for n in range(1000, 1040)
        ]
        assert [(score >= 0.5, lang_pred) for score, lang_pred, _ in predictions] == [
            (n % 2, lang) for n in range(40)
        ]


def test_serialization_omits_unused_embeddings(model):
    serialized = cloudpickle.dumps(model.network)
    text = make_document(5, "east", True).encode()
    assert len(serialized) < model.network.embeddings.nbytes / 4
    assert cloudpickle.loads(serialized).logit(text) == model.network.logit(text)


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = make_document(1, "north", False) * 6000
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} “BLOCKWIT!”",
        "blockwit",
        "blockwit",
    ]
    docs = make_corpus_df(spark, [(None, text, "east") for text in texts]).withColumn(
        "toxicity", F.lit("old")
    )
    scores = [row.toxicity.score for row in score_toxicity(docs, model).collect()]
    assert [score >= 0.5 for score in scores] == [False] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [True] * 3
    assert scores[0] == scores[1] and scores[-1] == scores[-2]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    outcomes = get_holdout_outcomes(
        queries.toxicity_scores(spark, data_dir), data_dir, "toxic"
    )
    assert all(row.predicted == (row.score >= 0.5) for _, row in outcomes)
    assert np.mean([row.predicted for label, row in outcomes if label]) > 0.9
    assert np.mean([row.predicted for label, row in outcomes if not label]) < 0.01
