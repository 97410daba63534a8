"""Read the corpus tables in a data folder.

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`; `labels` has `doc_id` and the labels `quality` and
`toxic`, each 0, 1 or null; `embeddings` has `vec_id` and the numeric array `embedding`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
