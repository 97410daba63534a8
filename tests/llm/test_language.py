import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import language, queries
from lotledger.llm.language import (
    NgramConfig,
    LanguageTrainingConfig,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from lotledger.llm.training import SampleLimits
from tests.llm.support import SYLLABLES, make_corpus_df, make_text
from tests.support import read_table, collect_sorted_tuples

LANGUAGE_NAMES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    """Train a language classifier on texts with 20% label noise."""
    rng = random.Random(0)
    label_offsets = rng.choices([0, 1, 2], [8, 1, 1], k=3000)
    rows = [
        (n, make_text(25, n, LANGUAGE_NAMES[n % 3]), LANGUAGE_NAMES[(n + offset) % 3])
        for n, offset in enumerate(label_offsets)
    ]
    rows += [(None, None, "void"), (1, "123", "digits"), (2, "no language given", None)]
    return train_language_model(
        make_corpus_df(spark, rows),
        LanguageTrainingConfig(steps=3000, rate=0.3, l1=0.3, reserve_one_in=3),
    )


@pytest.mark.parametrize("section", [7, 1000])
def test_ngram_counts_are_exact_for_any_section_size(monkeypatch, section):
    monkeypatch.setattr(language, "_SECTION_CHARS", section)
    text = make_text(12, 0, "south") + "😀"
    expected = Counter(
        text[start : start + length]
        for length in (1, 2, 3)
        for start in range(len(text) - length + 1)
    )
    assert sorted(NgramConfig().count(text.upper())[1]) == sorted(expected.values())


def test_model_is_sparse_accurate_and_calibrated(model):
    predictions = [
        model.predict(make_text(25, -n, LANGUAGE_NAMES[n % 3]).encode())
        for n in range(5000, 5300)
    ]
    assert model.languages == tuple(LANGUAGE_NAMES)
    assert [lang for lang, _ in predictions] == [
        LANGUAGE_NAMES[n % 3] for n in range(5000, 5300)
    ]
    assert np.mean([score for _, score in predictions]) == pytest.approx(0.8, abs=0.04)
    assert np.count_nonzero(model.weights) < 0.7 * 3 * np.count_nonzero(
        model.idf < model.idf.max()
    )


def test_temperature_calibration_uses_all_texts_outside_training_sample(
    spark, monkeypatch
):
    tallies, original_tally = [], language.tally_texts
    monkeypatch.setattr(
        language,
        "tally_texts",
        lambda *args: tallies.append(original_tally(*args)) or tallies[-1],
    )
    docs = make_corpus_df(
        spark,
        [
            (n, make_text(25, n, LANGUAGE_NAMES[n % 3]), LANGUAGE_NAMES[n % 3])
            for n in range(300)
        ],
    )
    train_language_model(
        docs, LanguageTrainingConfig(sample=SampleLimits(60, 1 << 20), steps=100)
    )
    assert tallies[-1][0] == pytest.approx(240)


def test_handles_edge_case_rows(spark, model):
    long_text = make_text(2000, 0, "north") + " " + make_text(100_000, 0, "east")
    mislabelled_row = (None, make_text(20, 0, "south"), "north")
    docs = make_corpus_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ² !?"),
            (4, long_text),
            mislabelled_row,
            mislabelled_row,
        ],
    )
    docs = docs.withColumns(
        {"lang_pred": F.lit("old"), "guess": F.lit("kept"), "row": F.lit(0)}
    )
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + [
        "east",
        "south",
        "south",
    ]
    assert [row.lang_score for row in predictions[:3]] == [0] * 3 and {
        row.guess for row in predictions
    } == {"kept"}
    assert collect_sorted_tuples(
        filter_by_language_score(docs, model), "doc_id", "lang_pred"
    ) == [(4, "old"), (None, "old"), (None, "old")]
    assert filter_by_language_score(docs, model, min_score=0.999).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id] and 0.5 < row.score <= 1
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
