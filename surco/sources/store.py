"""Tables a job writes: a folder per table under one workspace.

A workspace is created fresh for each run under the shared checkpoint folder,
so overwriting a table only ever replaces what the same run wrote.  Reading a
table back after writing also cuts the lineage of long plans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surco.session import new_workspace


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "TableStore":
        return cls(spark, new_workspace(spark, name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def _clustered(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None = None) -> DataFrame:
        """Range-partition on the partition columns so each task writes few folders.

        Hash partitioning would make every task write a file into every
        folder; range partitioning keeps a folder's rows in neighbouring tasks.
        ``cluster_by`` adds finer sort keys after the partition columns so the
        range bounds can fall inside one folder: a folder holding a third of
        all rows is then split over many tasks instead of landing in one.
        """
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionByRange(n, *partition_by, *(cluster_by or []))

    def write(self, name: str, df: DataFrame, mode: str = "overwrite",
              partition_by: list[str] | None = None, cluster_by: list[str] | None = None,
              keep_schema: bool = False, as_it_lies: bool = False) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored rows.

        ``as_it_lies``: the rows already lie by ``partition_by``, so they aren't shuffled.
        With ``keep_schema`` the table is read back with ``df``'s schema rather
        than an inferred one, so a table that came out empty reads as empty.
        """
        if partition_by and not as_it_lies:
            df = self._clustered(df, partition_by, cluster_by)
        w = df.write.mode(mode).format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(self.path(name))
        return self.read(name, schema=df.schema if keep_schema else None)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
               cluster_by: list[str] | None = None, keep_schema: bool = False) -> DataFrame:
        return self.write(name, df, "append", partition_by, cluster_by, keep_schema)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str],
                             cluster_by: list[str] | None = None, as_it_lies: bool = False) -> DataFrame:
        """Replace only the partitions present in ``df`` and return the stored table.

        The table is read back with ``df``'s schema, so a table whose first
        write was empty reads as empty.
        """
        self.replace_partitions(name, df, partition_by, cluster_by, as_it_lies)
        return self.read(name, schema=df.schema)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str],
                           cluster_by: list[str] | None = None, as_it_lies: bool = False) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite), without listing the others."""
        rows = df if as_it_lies else self._clustered(df, partition_by, cluster_by)
        (rows.write.mode("overwrite").format("parquet")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).save(self.path(name)))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        r = self.spark.read.format("parquet")
        if schema is not None:
            r = r.schema(schema)
        return r.load(self.path(name))

    def read_parts(self, name: str, column: str, values: list[str], schema: T.StructType | None = None) -> DataFrame | None:
        """Stored rows whose first partition column has one of ``values``, or None when there are none.

        Only the folders of those values are listed, however many the table has.
        """
        folders = [f for f in (f"{self.path(name)}/{column}={v}" for v in values) if self._exists(f)]
        if not folders:
            return None
        r = self.spark.read.format("parquet").option("basePath", self.path(name))
        return (r if schema is None else r.schema(schema)).load(folders)

    def has_data(self, name: str) -> bool:
        """True when the table's folder holds at least one data file (stops at the first)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return False
        files = fs.listFiles(p, True)
        while files.hasNext():
            if not files.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def read_or_empty(self, name: str, like: Callable[[], DataFrame]) -> DataFrame:
        """The stored table, or no rows shaped like ``like()`` when nothing was stored.

        A stream whose batches all derived no rows leaves a folder without
        data files; ``like`` builds a plan with the table's columns, only in
        that case, and the plan is never run.
        """
        return self.read(name) if self.has_data(name) else like().where(F.lit(False))

    def exists(self, name: str) -> bool:
        return self._exists(self.path(name))

    def _exists(self, folder: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
