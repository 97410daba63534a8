"""Build a deduplicated, source-mixed and tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. Stages pass extra
columns through, accept null and duplicate ids, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import bpe
from lotledger.llm.jaccard.join import drop_near_duplicates
from lotledger.llm.language import filter_by_language_score, train_language_model
from lotledger.llm.line_chunks import drop_repeated_chunks
from lotledger.llm.mixing import mix_sources
from lotledger.llm.queries import STANDARD_MIX
from lotledger.llm.tables import read_table
from lotledger.operators.skew import spread
from lotledger.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' `lang` labels and keep documents scoring at least 0.5.

    Documents whose text is null or has no letters are dropped. If no document has a `lang`, all are dropped.
    """
    docs = spread(docs, "doc_id")
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that appear earlier in the corpus and recompute `n_chars`.

    Documents emptied by deduplication are dropped; those that were already null or empty are kept.
    """
    return drop_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to source weights that cycle through 1, 2, 3 (null source last)."""
    return mix_sources(docs, STANDARD_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and the token count `n_tokens`. Null or empty text yields no tokens."""
    encoded = bpe.encode(docs, bpe.Vocabulary.load())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
