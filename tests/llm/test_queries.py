import inspect
import zlib

import pytest

from lotledger.llm import queries
from tests.llm.support import write_corpus
from tests.support import collect_sorted_tuples

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, outcome",
    [
        (queries.document_languages, ("und", 0)),
        (queries.quality_scores, (0.5, 1)),
        (queries.toxicity_scores, (0, 0)),
    ],
)
def test_held_out_rows_are_excluded_from_training(spark, tmp_path, query, outcome):
    held_out_id = next(n for n in range(999) if zlib.crc32(b"%d" % n) % 20 == 10)
    documents = [(held_out_id, "some text", "en"), (None, "more")]
    data_dir = write_corpus(tmp_path, documents=documents, labels=[(held_out_id, 0, 1)])
    assert collect_sorted_tuples(query(spark, data_dir)) == [
        (held_out_id, True, *outcome),
        (None, False, *outcome),
    ]
