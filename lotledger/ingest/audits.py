"""Data quality reports on source files and ingestion results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import strip
from lotledger.ingest import list_format
from lotledger.ingest.records import (
    accepted_files,
    decode_files,
    has_valid_key,
    locate_headers,
    read_records,
)
from lotledger.ingest.snapshots import READ_ORDER
from lotledger.operators.skew import salted_join
from lotledger.schema import ASSET_KEY, NUMERIC_COLUMNS, TRACKED_COLUMNS
from lotledger.sources.scratch import materialize

REPORT_COUNTS = (
    "fetches",
    "accepted_files",
    "keyless_files",
    "malformed_records",
    "listing_rows",
)


def build_ingest_report(
    records: DataFrame, runs: DataFrame, states: DataFrame
) -> DataFrame:
    """Report the status (`failed`, `parse_error` or `ok`) and counts for every state in each fetched run."""
    is_first_in_file = F.coalesce("record_no", F.lit(1)) == 1
    counts = materialize(
        records.groupBy("run_id", F.col("source_uf").alias("uf")).agg(
            F.count_if(is_first_in_file).alias("fetches"),
            F.count_if(is_first_in_file & F.col("accepted")).alias("accepted_files"),
            F.count_if(F.col("accepted") & ~F.col("has_key")).alias("keyless_files"),
            F.count_if(F.col("reason").isin("broken_quote", "too_many_fields")).alias(
                "malformed_records"
            ),
            F.count_if(has_valid_key()).alias("listing_rows"),
        )
    )
    fetched_runs = runs.join(counts, "run_id", "left_semi")
    with_states = fetched_runs.select(
        "run_id", states.agg(F.collect_list("uf")).scalar().alias("ufs")
    )
    expected = with_states.select("run_id", F.explode_outer("ufs").alias("uf")).dropna()
    status = (
        F.when(F.col("accepted_files") == 0, "failed")
        .when(F.col("keyless_files") == F.col("accepted_files"), "parse_error")
        .otherwise("ok")
    )
    report = expected.join(counts, ["run_id", "uf"], "left").fillna(0, REPORT_COUNTS)
    return report.select("run_id", "uf", status.alias("status"), *REPORT_COUNTS)


def profile_files(fetches: DataFrame) -> DataFrame:
    """Return the size, encoding, header position and recognized column count of each accepted file."""
    return locate_headers(decode_files(accepted_files(fetches))).select(
        "file_id",
        "source_uf",
        F.octet_length("payload").cast("long").alias("size_bytes"),
        F.when(list_format.is_latin1(F.col("payload")), "latin1")
        .otherwise("cp1252")
        .alias("file_encoding"),
        "header_line",
        "header_found",
        F.size("labels").alias("header_fields"),
        F.size(F.array_distinct(F.array_compact("columns"))).alias("known_columns"),
        "has_key",
    )


def audit_header_drift(fetches: DataFrame) -> DataFrame:
    """Report the mapped column and file counts per run and header label.

    A label is shadowed in a file when an earlier label maps to the same column.
    """
    headers = locate_headers(decode_files(accepted_files(fetches)))
    layouts = headers.groupBy("run_id", "labels").agg(F.count("*").alias("files"))
    labels = layouts.withColumn(
        "columns", F.transform("labels", list_format.column_named)
    ).select(
        "*",
        F.explode(F.array_distinct(F.array_remove("labels", ""))).alias("header_label"),
    )
    label = F.col("header_label")
    column = F.col("column_name")
    is_shadowed = F.array_position("columns", column) < F.array_position(
        "labels", label
    )
    return (
        labels.withColumn("column_name", list_format.column_named(label))
        .groupBy("run_id", label, column)
        .agg(
            F.sum("files").alias("file_count"),
            F.sum(F.when(is_shadowed, F.col("files")).otherwise(0)).alias(
                "shadowed_files"
            ),
        )
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their rejection reason and raw text."""
    rejected = records.dropna(subset="reason")
    return rejected.select(
        "file_id",
        "record_no",
        "run_id",
        "source_uf",
        "reason",
        "field_count",
        "record_text",
    )


def audit_number_formats(records: DataFrame) -> DataFrame:
    """Report parse counts and the value range per numeric column and text format, such as `R$ 9.9,9`."""
    field_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.regexp_replace(strip(F.col("raw")[name]), "[0-9]+", "9").alias("shape"),
            F.col(name).alias("number"),
        )
        for name in NUMERIC_COLUMNS
    )
    fields = records.filter(has_valid_key()).select(F.inline(F.array(*field_structs)))
    return fields.groupBy("column_name", "shape").agg(
        F.count("*").alias("field_count"),
        F.count("number").alias("parsed_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def audit_state_backfills(records: DataFrame) -> DataFrame:
    """Report whether each file's state was backfilled, and count records with a null or mismatched state."""
    uf = F.col("uf")
    return (
        records.filter(has_valid_key())
        .groupBy("file_id", "run_id", "source_uf")
        .agg(
            F.count("*").alias("listing_rows"),
            F.bool_and("backfilled").alias("backfilled"),
            F.count_if(uf.isNull()).alias("null_uf_rows"),
            F.count_if(~F.col("backfilled") & (uf != F.col("source_uf"))).alias(
                "foreign_uf_rows"
            ),
        )
    )


def find_duplicate_keys(listings: DataFrame) -> DataFrame:
    """Find duplicate asset keys per run and summarize their offers, including those lost to keep-first deduplication."""
    offers = listings.groupBy("run_id", ASSET_KEY, *TRACKED_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.collect_set("source_uf").alias("states"),
        F.min(F.struct(*READ_ORDER)).alias("place"),
    )
    # Exploding yields one row per offer and state. Count only each offer's first row to avoid double counting.
    by_state = offers.select("*", F.posexplode("states").alias("state_no", "source_uf"))
    is_first_state = F.col("state_no") == 0
    conflicts = by_state.groupBy("run_id", ASSET_KEY).agg(
        F.sum(F.when(is_first_state, F.col("copies"))).alias("copies"),
        F.size(F.collect_set("source_uf")).cast("long").alias("source_states"),
        F.count_if(is_first_state).alias("distinct_offers"),
        F.min("place")["file_id"].alias("kept_file_id"),
        F.min_by("preco", "place").alias("kept_preco"),
        F.min("preco").alias("min_preco"),
        F.max("desconto").alias("max_desconto"),
    )
    return conflicts.filter(F.col("copies") > 1)


def recover_utf8(fetches: DataFrame) -> DataFrame:
    """Parse typed records from UTF-8 files, which the default decoding would corrupt."""
    return read_records(
        fetches.filter(list_format.is_utf8(F.col("payload"))), "utf-8"
    ).filter(has_valid_key())


def find_redelivered_files(fetches: DataFrame) -> DataFrame:
    """Find accepted files that are byte-identical to an earlier delivery from the same state.

    Files are compared by length and SHA-512 digest to avoid shuffling payloads.
    """
    content_key = ["source_uf", "size_bytes", "digest"]
    files = materialize(
        accepted_files(fetches).select(
            "file_id",
            "run_id",
            "source_uf",
            F.octet_length("payload").cast("long").alias("size_bytes"),
            F.unhex(F.sha2("payload", 512)).alias("digest"),
        )
    )
    originals = files.groupBy(*content_key).agg(
        F.min(F.struct("run_id", "file_id")).alias("original"),
        F.count("*").alias("deliveries"),
    )
    duplicates = salted_join(
        files, originals.filter(F.col("deliveries") > 1), content_key
    )
    return duplicates.filter(F.col("file_id") != F.col("original.file_id")).select(
        "file_id",
        "run_id",
        "source_uf",
        "size_bytes",
        F.col("original.file_id").alias("original_file_id"),
        F.col("original.run_id").alias("original_run_id"),
        (F.col("run_id") != F.col("original.run_id")).alias("stale"),
    )
