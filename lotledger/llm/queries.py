"""Predefined corpus queries over a data folder."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import bpe
from lotledger.llm.jaccard.join import find_similar_groups
from lotledger.llm.language import identify_languages, train_language_model
from lotledger.llm.line_chunks import remove_repeated_chunks
from lotledger.llm.mixing import MixConfig, plan_mix, cyclic_weights
from lotledger.llm.quality import score_quality, train_quality_model
from lotledger.llm.sharding import write_shards
from lotledger.llm.tables import in_fold, read_table
from lotledger.llm.texts import utf8
from lotledger.llm.top_k import quantize, top_k
from lotledger.llm.toxicity import score_toxicity, train_toxicity_model
from lotledger.llm.training import build_labelled_examples
from lotledger.operators.skew import spread
from lotledger.sources.scratch import new_scratch_path

STANDARD_MIX = MixConfig(cyclic_weights((1, 2, 3)), share=1.0, max_repeats=3)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(
        _read_repartitioned_documents(spark, folder), vocabulary
    ).select("doc_id", "token_ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, returning each document's text and the removed positions."""
    return remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, folder, "documents").select("doc_id", "text", "source"),
        STANDARD_MIX,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the corpus, write it as 16 shards of equal row counts, and return each document's shard and slot."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return write_shards(docs, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_repartitioned_documents(spark, folder)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality (good if >= 0.3), holding out a fifth of the labels from training."""
    docs = _read_repartitioned_documents(spark, folder)
    held_out = in_fold(0, 5)
    examples = build_labelled_examples(
        docs, read_table(spark, folder, "labels").filter(~held_out), "quality"
    )
    return _select_predictions(
        score_quality(docs, train_quality_model(examples)),
        held_out,
        F.col("quality.score"),
        0.3,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity (toxic if >= 0.5), holding out a fifth of the labels from training."""
    docs = _read_repartitioned_documents(spark, folder)
    held_out = in_fold(0, 5)
    examples = build_labelled_examples(
        docs, read_table(spark, folder, "labels").filter(~held_out), "toxic", "lang"
    )
    return _select_predictions(
        score_toxicity(docs, train_toxicity_model(examples)),
        held_out,
        F.col("toxicity.score"),
        0.5,
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, using a 75% Jaccard similarity threshold on five-word shingles."""
    groups = find_similar_groups(
        _read_repartitioned_documents(spark, folder).select("doc_id", "text")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def _select_predictions(
    scored: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def _read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents"), "doc_id")


def _ids_sha256(token_ids: str) -> Column:
    @F.arrow_udf("string")
    def digest(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ],
            pa.string(),
        )

    return digest(token_ids)
