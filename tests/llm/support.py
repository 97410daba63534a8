"""Helpers for building small test corpora. All text is synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotledger.catalog import get_reference_sql
from tests.support import assert_same_rows, read_table

ARROW_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12 345 !?",
    "naïve café 東京 😀 \x00 end",
    "tab\tand\r\nbreaks\x0b\x0c",
]
SYLLABLES = {
    "north": ("ka", "rik", "sto", "ven", "gr", "olm", "usk", "dra"),
    "south": ("mi", "lu", "ña", "que", "zo", "bé", "ia", "ción"),
    "east": ("ши", "но", "вка", "тель", "ро", "да", "ем", "ый"),
}


def words(num_words, seed, language="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def make_text(num_words, seed, language="north"):
    return " ".join(words(num_words, seed, language))


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples of its leading columns; the remaining columns are null."""
    schema = ARROW_SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("documents", rows))


def write_corpus(data_dir, **rows_by_table):
    """Write the corpus tables to `data_dir`; omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def assert_matches_reference_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        for name in ARROW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_reference_sql(query))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_gradient(loss_fn, params, gradient):
    """Check `gradient` against central finite differences of `loss_fn`, which reads the array `params`."""
    for index in np.ndindex(params.shape):
        original, losses = params[index], []
        for delta in (1e-6, -1e-6):
            params[index] = original + delta
            losses.append(loss_fn())
        params[index] = original
        assert gradient[index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, abs=1e-6
        )


def get_holdout_outcomes(result_df, data_dir, label_column):
    """Validate the row count, holdout split and score range, then return (label, row) for labelled holdout rows."""
    labels = {
        row["doc_id"]: row[label_column] for row in read_table(data_dir, "labels")
    }
    rows = result_df.collect()
    assert len(rows) == len(read_table(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    return [
        (labels[row.doc_id], row)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
