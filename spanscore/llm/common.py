"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanscore.session import shared_dir, ship_package

#: Bytes of a lower-cased word: digits, a-z and every byte of a non-ASCII
#: letter; A-Z become a-z and all other ASCII characters become spaces.
WORD_BYTES = bytes(b if chr(b).isdigit() or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8 bytes; none for NULL."""
    return utf8(text).translate(WORD_BYTES).split()


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``."""
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage there."""
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def map_rows(df: DataFrame, function: Callable[[dict], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to Arrow batches given as ``{column: list}``.

    The function yields dictionaries of equally long columns in the order of
    ``schema``.
    """
    ship_package(df.sparkSession)
    arrow = to_arrow_schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for out in function(batch):
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x := out[f.name], pa.Array) else pa.array(x, type=f.type) for f in arrow],
                    schema=arrow)

    return df.mapInArrow(run, schema)
