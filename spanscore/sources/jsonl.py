"""JSON-lines export of chat examples for an outside trainer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_jsonl(lines: DataFrame, base: str, splits=("train", "eval")) -> None:
    """Write ``line`` text files under ``base/<split>``, replacing earlier files.

    ``lines`` has columns ``split`` and ``line``; the split filter is a
    simple predicate on an already materialised input, so each folder's
    write only scans its own rows.
    """
    for split in splits:
        (lines.where(F.col("split") == split).select("line")
         .write.mode("overwrite").text(f"{base}/{split}"))


def read_jsonl(spark: SparkSession, base: str, splits=("train", "eval")) -> DataFrame:
    """Every exported line with the name of its folder as ``split``."""
    frames = [spark.read.text(f"{base}/{s}").select(F.lit(s).alias("split"), F.col("value").alias("line"))
              for s in splits]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
