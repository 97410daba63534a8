"""Parse fetched payloads into typed records. Files are parsed in parallel, inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import parse_number
from lotledger.functions.text import strip
from lotledger.ingest import list_format
from lotledger.operators.skew import spread
from lotledger.schema import ASSET_KEY, LISTING_COLUMNS, NUMERIC_COLUMNS

MIN_FILE_BYTES = 201
SMALL_FILE_BYTES = 1 << 20

_DECODERS = {"cp1252": list_format.decode_windows, "utf-8": list_format.decode_utf8}


def is_accepted() -> Column:
    """Check whether a fetch succeeded and its payload meets the minimum list file size."""
    is_valid = (F.col("http_status") == 200) & (
        F.octet_length("payload") >= MIN_FILE_BYTES
    )
    return F.coalesce(is_valid, F.lit(False))


def accepted_files(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches that are large enough to parse."""
    return fetches.filter(F.col("http_status") == 200).filter(is_accepted())


def decode_files(files: DataFrame, encoding: str = "cp1252") -> DataFrame:
    """Decode each payload into a `text` column. `encoding` is `cp1252` (with a Latin-1 fallback) or `utf-8`."""
    return spread(files, "file_id").withColumn(
        "text", _DECODERS[encoding](F.col("payload"))
    )


def locate_headers(decoded_files: DataFrame) -> DataFrame:
    """Find each file's header, skipping any title lines.

    Adds `header_found`, `header_line` (0-based), `body` (the text from that line on), `labels` (stripped
    and lowercased), the `columns` they map to, and `has_key`. Falls back to the first non-blank line
    if no line matches the header pattern.
    """
    lines = F.col("_lines")
    position = F.col("_position")
    header = F.col("_header")
    body_lines = F.slice(
        lines, F.col("header_line") + 1, list_format.HEADER_SEARCH_LINES + 1
    )
    labels = F.transform(
        list_format.split_fields(header), lambda field: F.lower(strip(field))
    )
    return (
        decoded_files.withColumn(
            "_lines", list_format.split_leading_lines(F.col("text"))
        )
        .withColumn("_position", list_format.find_header_position(lines))
        .withColumns(
            {
                "header_found": position > 0,
                "header_line": F.greatest(position - 1, F.lit(0)),
            }
        )
        .withColumn("body", F.array_join(body_lines, "\n"))
        .withColumn("_header", list_format.extract_header(F.col("body")))
        .withColumn("labels", F.when(header != "", labels).otherwise(F.array()))
        .withColumn("columns", F.transform("labels", list_format.column_named))
        .withColumn("has_key", F.array_position("columns", ASSET_KEY) > 0)
        .drop("text", "_lines", "_position", "_header")
    )


def read_records(fetches: DataFrame, encoding: str = "cp1252") -> DataFrame:
    """Parse accepted files whose header includes the asset key into one row per record.

    Each row has the fetch metadata, `accepted`, `has_key`, `record_no` (1-based), `field_count`, the
    typed listing columns, and their unstripped strings in the `raw` struct. Rejected records also have
    a `reason` and `record_text`. `backfilled` is true when no valid record in the file has a state,
    in which case all of them use `source_uf`. A fetch without records yields one row with a null
    `record_no`. Spark prunes any columns that the caller does not use.
    """
    passthrough_columns = [
        *(name for name in fetches.columns if name != "payload"),
        "accepted",
        "has_key",
        "backfilled",
    ]
    # Use an outer explode: for an inner one, Spark infers a filter that decodes every file again.
    exploded = F.posexplode_outer("_records").alias("_index", "_record")
    records = _split_into_records(fetches, encoding).select(
        *passthrough_columns, "_slots", "_width", exploded
    )
    if _has_file_size_skew(fetches):
        records = records.repartition(
            fetches.sparkSession.sparkContext.defaultParallelism, "file_id", "_index"
        )
    return _with_listing_columns(_split_into_fields(records, passthrough_columns))


def has_valid_key() -> Column:
    """Check whether a row from `read_records` is a well-formed record with an asset key."""
    return F.col("record_no").isNotNull() & F.col("reason").isNull()


def _split_into_records(fetches: DataFrame, encoding: str) -> DataFrame:
    """Add each fetch's records, header field count, and the field index of each listing column (-1 if missing)."""
    files = fetches.withColumns(
        {"accepted": is_accepted(), "payload": F.when(is_accepted(), F.col("payload"))}
    )
    field_indices = (
        (F.array_position("columns", name) - 1).cast("int").alias(name)
        for name in LISTING_COLUMNS
    )
    return (
        locate_headers(decode_files(files, encoding))
        .withColumns({"_slots": F.struct(*field_indices), "_width": F.size("labels")})
        .withColumn(
            "_records",
            F.when(F.col("has_key"), list_format.extract_records(F.col("body"))),
        )
        .withColumn(
            "backfilled",
            (F.col("_slots.uf") < 0) | ~F.exists("_records", _has_state_value),
        )
    )


def _split_into_fields(records: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Split records into fields using a Spark generator, so downstream filters do not repeat the split."""
    record = F.col("_record")
    fields = F.col("_fields")
    reason = F.when(record.isNotNull(), _rejection_reason(F.col("_broken"), fields))
    return records.select("*", F.inline(_split(record))).select(
        *passthrough_columns,
        (F.col("_index") + 1).alias("record_no"),
        F.when(~F.col("_broken"), F.size(fields)).alias("field_count"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), record).alias("record_text"),
        F.struct(
            *(_get_field_value(fields, name).alias(name) for name in LISTING_COLUMNS)
        ).alias("raw"),
    )


def _with_listing_columns(records: DataFrame) -> DataFrame:
    raw_columns = {name: F.col("raw")[name] for name in LISTING_COLUMNS}
    raw_columns["uf"] = F.when(F.col("backfilled"), F.col("source_uf")).otherwise(
        raw_columns["uf"]
    )
    typed_columns = {
        name: parse_number(text) if name in NUMERIC_COLUMNS else strip(text)
        for name, text in raw_columns.items()
    }
    return records.withColumns(typed_columns)


def _has_file_size_skew(fetches: DataFrame) -> bool:
    """Check whether one file is large enough to cause a straggler task.

    Inputs with many partitions per core are not measured, since no single file can dominate them.
    """
    cores = fetches.sparkSession.sparkContext.defaultParallelism
    if fetches.rdd.getNumPartitions() > 8 * cores:
        return False
    max_bytes, total_bytes = fetches.agg(
        F.max(F.octet_length("payload")), F.sum(F.octet_length("payload"))
    ).first()
    return bool(total_bytes) and max_bytes > max(SMALL_FILE_BYTES, total_bytes / cores)


def _split(record: Column) -> Column:
    """Return an array of one struct containing the record's fields and a malformed quoting flag."""
    return F.array(
        F.struct(
            list_format.split_fields(record).alias("_fields"),
            list_format.has_broken_quote(record).alias("_broken"),
        )
    )


def _get_field_value(fields: Column, column_name: str) -> Column:
    return list_format.field_value(F.get(fields, F.col("_slots")[column_name]))


def _rejection_reason(has_broken_quote: Column, fields: Column) -> Column:
    return (
        F.when(has_broken_quote, "broken_quote")
        .when(F.size(fields) > F.col("_width"), "too_many_fields")
        .when(
            F.coalesce(strip(_get_field_value(fields, ASSET_KEY)), F.lit("")) == "",
            "no_key",
        )
    )


def _has_state_value(record: Column) -> Column:
    return F.exists(
        _split(record),
        lambda parsed: _get_field_value(parsed["_fields"], "uf").isNotNull()
        & _rejection_reason(parsed["_broken"], parsed["_fields"]).isNull(),
    )
