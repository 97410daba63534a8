import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotledger.llm import line_chunks as module
from lotledger.llm import queries
from lotledger.llm.line_chunks import (
    Chunking,
    drop_repeated_chunks,
    line_chunks,
    line_windows,
    remove_repeated_chunks,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, make_text
from tests.support import get_executed_plan, collect_sorted_tuples


def make_lines(count, seed):
    return [make_text(6, f"{seed} {i}") for i in range(count)]


def collect_chunks_by_document(spark, texts, chunking=Chunking()):
    chunks = defaultdict(list)
    for row in (
        line_chunks(make_corpus_df(spark, texts.items()), chunking)
        .orderBy("doc_id", "start")
        .collect()
    ):
        chunks[row.doc_id].append(
            (
                row.start,
                tuple(
                    texts[row.doc_id].split("\n")[row.start : row.start + row.n_lines]
                ),
            )
        )
    return chunks


def find_duplicate_passage_lines(lines, seen_windows):
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    runs = [set()]
    for first, last in zip(nonblank_indices, nonblank_indices[1:]):
        window = tuple(lines[first : last + 1])
        if window in seen_windows:
            runs[-1] |= set(range(first, last + 1))
        else:
            runs.append(set())
        seen_windows.add(window)
    return {
        i for run in runs if sum(len(lines[i].split()) for i in run) > 50 for i in run
    }


def brute_force_deduplicate(texts, chunks):
    seen_chunks = set()
    seen_windows = set()
    deduplicated = {}
    for doc_id, text in sorted(texts.items()):
        duplicate_indices = find_duplicate_passage_lines(text.split("\n"), seen_windows)
        for start, chunk in chunks[doc_id]:
            duplicate_indices |= (
                set(range(start, start + len(chunk))) if chunk in seen_chunks else set()
            )
            seen_chunks.add(chunk)
        deduplicated[doc_id] = "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if i not in duplicate_indices
        )
    return deduplicated


def make_overlapping_documents():
    rng = random.Random(1)
    passages = [make_lines(rng.randint(1, 25), seed) for seed in range(12)] + [
        ["same"] * 70,
        ["", " ", ""],
    ]
    return {
        n: "\n".join(
            make_lines(n % 4, f"own {n}") + sum(rng.choices(passages, k=3), [])
        )
        for n in range(60)
    }


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(window=3, min_lines=4, max_lines=6)]
)
def test_chunks_partition_text_and_are_shift_resistant(spark, chunking):
    passage = make_lines(200, 0)
    texts = {
        shift: "\n".join(make_lines(shift, "before") + passage) for shift in range(5)
    }
    chunks = collect_chunks_by_document(spark, texts, chunking)
    for shift, text in texts.items():
        doc_chunks = [chunk for _, chunk in chunks[shift]]
        assert "\n".join(sum(doc_chunks, ())) == text
        assert all(
            chunking.min_lines <= len(chunk) < chunking.max_lines + chunking.min_lines
            for chunk in doc_chunks
        )
        assert {chunk for start, chunk in chunks[0] if start > 20} <= set(doc_chunks)


def test_deduplication_keeps_first_occurrence(spark):
    texts = make_overlapping_documents()
    expected = brute_force_deduplicate(texts, collect_chunks_by_document(spark, texts))
    assert sum(map(len, expected.values())) < sum(map(len, texts.values())) / 2
    assert (
        dict(
            collect_sorted_tuples(
                remove_repeated_chunks(make_corpus_df(spark, texts.items())),
                "doc_id",
                "text",
            )
        )
        == expected
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    texts = make_overlapping_documents()
    expected = brute_force_deduplicate(texts, collect_chunks_by_document(spark, texts))
    monkeypatch.setattr(
        module,
        "line_chunks",
        lambda *args: line_chunks(*args).withColumn("chunk_hash", F.lit(0)),
    )
    monkeypatch.setattr(
        module,
        "line_windows",
        lambda docs: line_windows(docs).withColumn("chunk_hash", F.lit(0)),
    )
    assert (
        dict(
            collect_sorted_tuples(
                remove_repeated_chunks(make_corpus_df(spark, texts.items())),
                "doc_id",
                "text",
            )
        )
        == expected
    )


def test_duplicate_passages_over_fifty_words_are_fully_removed_at_any_offset(spark):
    texts, expected = {}, {}
    for length in range(2, 11):
        passage = [
            make_text(len(range(i, 51, length)), f"passage {length} {i}")
            for i in range(length)
        ]
        for occurrence in range(16):
            doc_id = len(texts)
            before = make_lines((occurrence + 2) % 4, f"before {doc_id}")
            after = make_lines(3 - occurrence // 4, f"after {doc_id}")
            texts[doc_id] = "\n".join(before + passage + after)
            expected[doc_id] = (
                ("\n".join(before + after), [(len(before), length)])
                if occurrence
                else (texts[doc_id], [])
            )

    rows = remove_repeated_chunks(make_corpus_df(spark, texts.items())).collect()
    assert {
        row.doc_id: (row.text, list(map(tuple, row.removed_spans))) for row in rows
    } == expected


def test_chunks_include_blank_lines_without_shifting_boundaries(spark):
    passage = make_lines(60, 0)
    texts = {
        0: "\n".join(passage),
        1: "\n\n".join(passage),
        2: "\n \r\n\t\n".join(["", *passage, ""]),
    }
    chunks = collect_chunks_by_document(spark, texts)
    for doc_id, text in texts.items():
        doc_chunks = [chunk for _, chunk in chunks[doc_id]]
        assert "\n".join(sum(doc_chunks, ())) == text
        assert [tuple(filter(str.strip, chunk)) for chunk in doc_chunks] == [
            chunk for _, chunk in chunks[0]
        ]


def test_duplicate_document_with_blank_lines_is_fully_removed(spark):
    texts = [
        padding + "\n\n".join(make_lines(count, f"{count}{padding}")) + padding
        for count in range(2, 14)
        for padding in ("", "\n")
    ]
    docs = make_corpus_df(spark, enumerate(texts * 2))
    assert dict(
        collect_sorted_tuples(remove_repeated_chunks(docs), "doc_id", "text")
    ) == dict(enumerate(texts + [""] * len(texts)))
    assert dict(
        collect_sorted_tuples(drop_repeated_chunks(docs), "doc_id", "text")
    ) == dict(enumerate(texts))


def test_handles_edge_case_rows(spark):
    repeated_text = "a\nb"
    unique_text = "c\nd"
    long_text = "\n".join(map(str, range(50_000)))
    unchanged_rows = [
        (100 + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS[:-1] * 2, long_text])
    ]
    rows = [
        (None, repeated_text),
        (5, repeated_text),
        (5, repeated_text),
        (7, repeated_text),
        (7, repeated_text),
        (7, unique_text),
        (8, repeated_text + "\r"),
        *unchanged_rows,
    ]
    extra_columns = {
        "found": F.lit("kept"),
        "removed_lines": F.lit("old"),
        "a.b": F.create_map(F.lit(1), F.lit(2)),
    }
    result = remove_repeated_chunks(
        make_corpus_df(spark, rows).withColumns(
            extra_columns | {"row_hash": F.lit(0), "spans": F.lit(0)}
        )
    )

    expected = [
        (None, "", 2),
        (5, repeated_text, 0),
        (5, repeated_text, 0),
        (7, "", 2),
        (7, "", 2),
        (7, unique_text, 0),
        (8, repeated_text + "\r", 0),
    ]
    expected += [(*row, 0) for row in unchanged_rows]
    actual = collect_sorted_tuples(result, "doc_id", "text", "removed_lines", "found")
    assert sorted(actual, key=repr) == sorted(
        ((*row, "kept") for row in expected), key=repr
    )


def test_deduplicates_sample_data_without_python_udfs_or_cross_joins(
    spark, sample_dir, written_plans
):
    result = queries.deduplicated_lines(spark, sample_dir)
    plans = get_executed_plan(result) + "".join(written_plans)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)
    assert (
        0.03
        < result.agg(F.avg((F.col("removed_lines") > 0).cast("int"))).first()[0]
        < 0.3
    )
