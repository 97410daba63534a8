from collections import Counter

import corpus_pipeline
from lotledger.llm import bpe
from tests.llm.support import ARROW_SCHEMAS, make_text, write_corpus


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    clean_texts = {
        n: "\n".join(make_text(12, f"{n} {line}") for line in range(4))
        for n in range(60)
    }
    one_line = make_text(200, "one line")
    edge_cases = {
        100: None,
        101: "12 34",
        102: clean_texts[0],
        103: one_line,
        104: one_line + " more",
        None: make_text(30, "no id"),
    }
    rows = [
        (n, text, "north", "abc"[(n or 0) % 3], 0)
        for n, text in (clean_texts | edge_cases).items()
    ]

    stages = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda docs: stages.append(materialize(docs)) or stages[-1],
    )
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[*rows, rows[5]])
    )

    assert all(
        stage.columns == ARROW_SCHEMAS["documents"].names for stage in stages[:-1]
    )
    language_filtered, chunk_deduped, doc_deduped, mixed = (
        Counter(row.doc_id for row in stage.collect()) for stage in stages[:-1]
    )
    assert language_filtered == Counter([*clean_texts, 5, 102, 103, 104, None])
    assert chunk_deduped == Counter([*clean_texts, 5, 103, 104, None])
    assert doc_deduped == Counter([*clean_texts, 103, None])
    assert set(mixed) < set(doc_deduped) and max(mixed.values()) == 2
    assert all(row.n_chars == len(row.text) for row in stages[-2].collect())

    decoded = bpe.decode(tokens_df, bpe.Vocabulary.load()).collect()
    assert Counter(row.doc_id for row in decoded) == mixed
    assert all(
        row.decoded.decode() == (clean_texts | edge_cases)[row.doc_id]
        for row in decoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
