"""Ingestion reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.ingest import audits, snapshots
from lotledger.ingest.records import has_valid_key, read_records
from lotledger.schema import ASSET_KEY, LISTING_COLUMNS
from lotledger.sources.landing import land_files, scan_landed_files
from lotledger.sources.scratch import new_scratch_path
from lotledger.sources.store import Store
from lotledger.sources.tables import Tables


def parse_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records that have a valid key, with their source file and record number. Duplicates are kept."""
    listings = read_records(Tables(spark, data_dir).fetches).filter(has_valid_key())
    return listings.select(
        "run_id", "source_uf", "file_id", "record_no", *LISTING_COLUMNS
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch failures, parse errors and row counts per run and state."""
    catalog = Tables(spark, data_dir)
    return audits.build_ingest_report(
        read_records(catalog.fetches), catalog.runs, catalog.states
    )


def list_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetched payloads to a landing directory, then scan it and profile each file."""
    landing_dir = new_scratch_path(spark, "landing")
    land_files(Tables(spark, data_dir).fetches, landing_dir)
    return audits.profile_files(scan_landed_files(spark, landing_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's header labels and the columns they map to, to detect schema drift."""
    return audits.audit_header_drift(Tables(spark, data_dir).fetches)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records rejected during ingestion to a quarantine table."""
    rejected = audits.get_rejected_records(
        read_records(Tables(spark, data_dir).fetches)
    )
    return Store.scratch(spark).publish_table("quarantine", rejected)


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each number format is parsed, to detect silent nulls and mis-scaled prices."""
    return audits.audit_number_formats(read_records(Tables(spark, data_dir).fetches))


def state_backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file's state column was backfilled or differs from the requested state."""
    return audits.audit_state_backfills(read_records(Tables(spark, data_dir).fetches))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset keys that appear more than once in a run's files."""
    catalog = Tables(spark, data_dir)
    return audits.find_duplicate_keys(
        snapshots.get_ranked_listings(read_records(catalog.fetches), catalog.states)
    )


def snapshot_best_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run's listings, keeping the highest discount instead of the first record."""
    catalog = Tables(spark, data_dir)
    return snapshots.deduplicate_by_best_discount(
        snapshots.get_ranked_listings(read_records(catalog.fetches), catalog.states)
    )


def recover_utf8_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correctly decoded listings from files that were delivered as UTF-8."""
    listings = audits.recover_utf8(Tables(spark, data_dir).fetches)
    output_columns = (
        "cidade",
        "bairro",
        "endereco",
        "preco",
        "modalidade",
        "descricao",
    )
    return listings.select("file_id", "record_no", ASSET_KEY, *output_columns)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are byte-identical to an earlier delivery, to detect stale sources."""
    return audits.find_redelivered_files(Tables(spark, data_dir).fetches)
