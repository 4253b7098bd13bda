"""Reading input tables and writing job outputs as catalog tables.

Inputs are parquet files named ``<table>.parquet`` under a root folder.
Outputs live in a catalog namespace whose data folder sits under the shared
folder of the cluster, so executors on any host can read and write them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.session import shared_dir
from spanscore.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def prompt_text(spark: SparkSession, root: str, prompt_id: int) -> str:
    """The instruction text of one prompt template, as a Python string.

    The template table is a small registry; one row is fetched so that the
    text can become a literal that Catalyst folds into every prompt.
    """
    row = (read_table(spark, root, "prompt_templates")
           .where(F.col("prompt_id") == F.lit(prompt_id))
           .select("text").limit(1).collect())
    if not row or row[0]["text"] is None:
        raise ValueError(f"prompt {prompt_id} is not in prompt_templates")
    return row[0]["text"]


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class Workspace:
    """A catalog namespace for job outputs, stored under the shared folder.

    ``Workspace(spark)`` makes a namespace with a fresh name; pass ``name``
    (and optionally ``location``) to reuse an existing one across runs.
    """

    def __init__(self, spark: SparkSession, name: str | None = None,
                 location: str | None = None):
        self.spark = spark
        self.name = name or f"spanscore_{uuid.uuid4().hex[:12]}"
        if not _NAME.match(self.name):
            raise ValueError(f"bad namespace name {self.name!r}")
        self.location = (location or f"{shared_dir(spark)}/warehouse/{self.name}.db").rstrip("/")

    def ensure(self) -> "Workspace":
        """Create the namespace if it does not exist yet."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.name}` LOCATION '{self.location}'")
        return self

    def table(self, name: str) -> str:
        """Fully qualified name of table ``name`` in this namespace."""
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"`{self.name}`.`{name}`"

    def path(self, name: str) -> str:
        """A folder under the namespace for non-table outputs (files, checkpoints)."""
        return f"{self.location}/_files/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{name}")

    def register_inputs(self, root: str, *names: str) -> list[str]:
        """Register input tables under ``root`` as external catalog tables.

        Each ``<root>/<name>.parquet`` becomes table ``name`` of this
        namespace with its declared schema, so it can be scanned with
        ``spark.table`` or SQL; nothing is copied.
        """
        self.ensure()
        for name in names:
            if not self.exists(name):
                self.spark.catalog.createTable(f"{self.name}.{name}", path=f"{root.rstrip('/')}/{name}.parquet",
                                               source="parquet", schema=SCHEMAS[name])
        return [self.table(n) for n in names]

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Save ``df`` as table ``name``, replacing earlier contents; return it read back."""
        self.ensure()
        writer = df.write.format("parquet").mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table(name))
        return self.read(name)

    def create_if_absent(self, df: DataFrame, name: str) -> bool:
        """Write ``df`` as table ``name`` only when no such table exists.

        Returns whether the table was written.  An existing table is neither
        replaced nor appended to.
        """
        self.ensure()
        if self.exists(name):
            return False
        df.write.format("parquet").mode("ignore").saveAsTable(self.table(name))
        return True

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Append ``df`` to table ``name``, creating it on first use."""
        self.ensure()
        if self.exists(name):
            df.select(*self.read(name).columns).write.insertInto(self.table(name))
        else:
            writer = df.write.format("parquet").mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.saveAsTable(self.table(name))
        return self.read(name)

    def overwrite_partitions(self, df: DataFrame, name: str) -> DataFrame:
        """Replace only the partitions of table ``name`` that ``df`` has rows for.

        Dynamic partition overwrite is switched on for this write only.
        """
        key = "spark.sql.sources.partitionOverwriteMode"
        conf = df.sparkSession.conf  # a micro-batch runs in its stream's own session
        before = conf.get(key, None)
        conf.set(key, "dynamic")
        try:
            df.select(*self.read(name).columns).write.insertInto(self.table(name), overwrite=True)
        finally:
            conf.set(key, before or "static")
        self.spark.catalog.refreshTable(f"{self.name}.{name}")
        return self.read(name)

    def write_checked(self, checked: DataFrame, name: str, valid: str | None, quarantine: str) -> DataFrame:
        """Save validated rows once, partitioned by ``is_valid``, with views for each side.

        ``checked`` has ``is_valid`` and ``reasons`` columns.  View ``valid``
        holds the passing rows without the check columns (skipped when
        ``None``); view ``quarantine`` holds the failing rows with their
        reasons.  Each view reads only its own partition, so passing rows
        on and quarantining the rest costs one write and no re-read.
        """
        table = self.overwrite(checked, name, partition_by=["is_valid"])
        source = self.table(name)
        if valid is not None:
            keep = ", ".join(f"`{c}`" for c in checked.columns if c not in ("is_valid", "reasons"))
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(valid)} AS "
                           f"SELECT {keep} FROM {source} WHERE is_valid")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(quarantine)} AS "
                       f"SELECT * FROM {source} WHERE NOT is_valid")
        return table

    def recreate(self, df: DataFrame, name: str, ddl_columns: str) -> DataFrame:
        """Drop table ``name``, create it with the declared columns, insert ``df``.

        ``ddl_columns`` is a column list such as ``"id BIGINT, tags ARRAY<STRING>"``;
        ``df`` is matched to it by column name.
        """
        self.ensure()
        target = self.table(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {target}")
        self.spark.sql(f"CREATE TABLE {target} ({ddl_columns}) USING parquet")
        df.select(*self.read(name).columns).write.insertInto(target)
        return self.read(name)
