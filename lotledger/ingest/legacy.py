"""Convert legacy snapshots, which store timestamps and nulls as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import strip
from lotledger.functions.times import parse_wall_clock
from lotledger.operators.ranking import first_per_key
from lotledger.schema import ASSET_KEY, SNAPSHOT_COLUMNS

# Strings that represent null in the legacy format, and the columns that use them.
NULL_TOKENS = ("nan", "None")
_NULL_TOKEN_COLUMNS = (
    "cidade",
    "bairro",
    "endereco",
    "modalidade",
    "descricao",
    "link",
)


def convert_legacy_snapshots(legacy_snapshots: DataFrame) -> DataFrame:
    """Convert rows with a valid timestamp to the snapshot schema, deduplicated by asset and timestamp.

    Stored timestamps are already in local time and their UTC offset is incorrect, so the offset is dropped.
    """
    observed_at = parse_wall_clock(F.col("time_text"))
    cleaned_columns = {
        name: F.when(~F.col(name).isin(*NULL_TOKENS), F.col(name))
        for name in _NULL_TOKEN_COLUMNS
    }
    typed_rows = legacy_snapshots.withColumnRenamed(
        "observed_at", "time_text"
    ).withColumns(
        {
            **cleaned_columns,
            "uf": strip(F.col("uf")),
            "observed_at": observed_at,
            "observed_date": observed_at.cast("date"),
        }
    )
    valid_rows = typed_rows.filter(F.col("observed_at").isNotNull())
    return first_per_key(valid_rows, [ASSET_KEY, "observed_at"], ["time_text"]).select(
        *SNAPSHOT_COLUMNS
    )


def find_invalid_timestamps(legacy_snapshots: DataFrame) -> DataFrame:
    """Return the raw rows that cannot be imported because their timestamp does not parse."""
    return legacy_snapshots.filter(parse_wall_clock(F.col("observed_at")).isNull())
