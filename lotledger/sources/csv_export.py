"""Spreadsheet-compatible, semicolon-delimited CSV exports that round-trip without loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.numbers import plain_decimal
from lotledger.schema import (
    ASSET_KEY,
    NUMERIC_COLUMNS,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_COLUMNS,
)

BYTE_ORDER_MARK = "\ufeff"
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(listings: DataFrame, folder: str) -> None:
    """Write listings to a new folder as CSV, keeping each file within the spreadsheet row limit.

    Every file starts with a header, so prefixing the first column name with a byte order mark
    puts one at the start of each file.
    """
    string_columns = {name: plain_decimal(F.col(name)) for name in NUMERIC_COLUMNS}
    string_columns["observed_at"] = F.col("observed_at").cast("string")
    df = (
        listings.select(*SNAPSHOT_COLUMNS)
        .withColumns(string_columns)
        .withColumnRenamed(ASSET_KEY, BYTE_ORDER_MARK + ASSET_KEY)
    )
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported files with the snapshot schema. Empty strings are read as null."""
    return (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
