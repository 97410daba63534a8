import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.llm.training import (
    SampleLimits,
    draw_sample,
    build_labelled_examples,
    get_calibration_examples,
)
from tests.llm.support import make_arrow_table, make_corpus_df
from tests.support import collect_sorted_tuples


def test_sample_is_bounded_balanced_and_unaffected_by_duplicates(spark):
    rows = [(f"text {n:04}", int(n < 100)) for n in range(2000)] + [
        ("text 1999", 0)
    ] * 3000
    examples = spark.createDataFrame(
        [*rows, ("x" * 500, 1), ("unmarked", None)], "text string, label int"
    )
    sample = draw_sample(examples, SampleLimits(max_rows=100, max_bytes=2000), seed=0)
    assert len(set(sample.texts)) == 100 and 35 < Counter(sample.labels)[1] < 65
    assert sample.population == {0: 1900, 1: 100}
    assert sample.log_odds_correction == pytest.approx(math.log(100 / 1900), abs=0.7)
    assert (
        draw_sample(examples.repartition(3), SampleLimits(100, 455), seed=0).texts
        == sample.texts[:50]
    )


def test_calibration_set_keeps_all_unsampled_examples_reweighted_to_population(spark):
    rows = [(f"tëxt {n}", int(n < 100)) for n in range(1000)] * 2
    examples = spark.createDataFrame(
        [*rows, ("unmarked", None)], "text string, label int"
    )
    sample = draw_sample(examples, SampleLimits(max_rows=100, max_bytes=2000), seed=0)
    calibration_df, weights = get_calibration_examples(examples, sample)
    unsampled_rows = sorted(row for row in rows if row[0].encode() not in sample.texts)
    assert (
        sorted(collect_sorted_tuples(calibration_df)) == unsampled_rows
        and len(unsampled_rows) == 1800
    )
    assert sum(weights[label] for _, label in unsampled_rows) == pytest.approx(1800)
    assert sum(weights[label] * label for _, label in unsampled_rows) == pytest.approx(
        180
    )


def test_null_and_conflicting_labels(spark):
    docs = make_corpus_df(
        spark, [(1, "a"), (2, "b"), (3, None), (None, "d"), (5, "e")]
    ).withColumn("toxic", F.lit("clash"))
    labels = make_arrow_table(
        "labels",
        [
            (1, 0, 0),
            (1, 0, 1),
            (2, 0, None),
            (3, 0, 0),
            (3, 0, 0),
            (None, 0, 1),
            (9, 0, 1),
        ],
    )
    assert collect_sorted_tuples(
        build_labelled_examples(docs, spark.createDataFrame(labels), "toxic")
    ) == [("a", 1), (None, 0)]
