"""Import of stored results from pipe-separated, multi-line text files.

Each file has a header row; fields holding a pipe, a quote or a line break
are wrapped in double quotes with inner quotes doubled, and an empty field
is NULL.  Multi-line records make a file unsplittable, so parallelism comes
from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanscore.functions.cleaners import loose_list

RESULTS_TEXT = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("gold_text", T.StringType()),
    T.StructField("predicted_text", T.StringType()),
])

CSV_OPTIONS = {
    "header": "true",
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType = RESULTS_TEXT) -> DataFrame:
    """Read pipe-separated multi-line files under ``path`` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def import_results(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, sentence, gold, predictions`` from stored result files.

    Both list columns are text such as ``[a, b]`` and are read with the
    loose-list cleaner; an empty sentence field comes back NULL.
    """
    raw = read_delimited(spark, path)
    return raw.select("record_id",
                      F.when(F.col("sentence") == "", None).otherwise(F.col("sentence")).alias("sentence"),
                      loose_list("gold_text").alias("gold"),
                      loose_list("predicted_text").alias("predictions"))
