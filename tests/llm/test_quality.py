import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import quality, queries
from lotledger.llm.quality import (
    QualityTrainingConfig,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_gradient,
    make_corpus_df,
    get_holdout_outcomes,
    words,
)


def make_document(seed, corrupt_index=None):
    """Build a document of six passages, corrupting the one at `corrupt_index` if given."""
    return " ".join(
        word + "###" * (i // 48 == corrupt_index)
        for i, word in enumerate(words(6 * 48, seed))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_document(n), 1) for n in range(150)] + [
        (make_document(n, n % 6), 0) for n in range(150, 250)
    ]
    return train_quality_model(
        spark.createDataFrame(rows, "text string, label int"),
        QualityTrainingConfig(steps=300),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_parameters = quality._init_parameters(
        4, QualityTrainingConfig(encoding_size=3, attention_size=2), rng
    )
    parameters = {
        name: value.astype(float) for name, value in initial_parameters.items()
    }
    bags = [rng.random((size, 4)) for size in (3, 1, 5)]
    labels = np.array([1, 0, 0])

    def compute_loss():
        logits = quality._forward(
            parameters, np.concatenate(bags), np.array([3, 1, 5])
        ).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in quality._gradients(parameters, bags, labels).items():
        assert_gradient(compute_loss, parameters[name], gradient)


@pytest.mark.parametrize("spoilt", range(6))
def test_attention_peaks_on_corrupted_passage(model, spoilt):
    score, attention = model.predict(make_document(999 + spoilt, spoilt).encode())
    assert (
        score < 0.1
        and attention.argmax() == spoilt
        and attention.sum() == pytest.approx(1)
    )
    assert model.predict(make_document(999 + spoilt).encode())[0] > 0.9


def test_handles_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 600_000,
        make_document(1),
        make_document(1),
        " ".join(words(100_000, 0)),
    ]
    docs = make_corpus_df(spark, [(None, text) for text in texts]).withColumn(
        "quality", F.lit("old")
    )
    predictions = [row.quality for row in score_quality(docs, model).collect()]
    assert (
        all(0 <= pred.score <= 1 for pred in predictions)
        and predictions[0] == predictions[1]
        and predictions[-2] == predictions[-3]
    )
    assert len(predictions[-1].attention) >= 100_000 / 48


def test_single_class_training_gives_constant_score(spark):
    examples = spark.createDataFrame([("fine", 1), (None, 1)], "text string, label int")
    assert train_quality_model(examples).predict(b"anything") == (1, None)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    outcomes = get_holdout_outcomes(
        queries.quality_scores(spark, sample_dir), sample_dir, "quality"
    )
    assert all(row.predicted == (row.score >= 0.3) for _, row in outcomes)
    assert np.mean([label == row.predicted for label, row in outcomes]) > 0.96
