"""A lasting table with one row per key: rows are inserted, updated and deleted.

The rows lie in buckets by key.  A merge rewrites only the buckets that its
changes fall into, in a new folder, and then publishes a new version: one small
file that names the folder of every bucket.  Readers see the old version or the
new one.  A merge that fails leaves the old version in place.  Folders of older
versions stay, for readers that are still at work on them.

One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import staged

BUCKETS = 64


@dataclass
class KeyedTable:
    """The table in folder ``path``; ``columns`` is its schema as DDL, ``key`` the columns that name a row.

    ``bucket_by`` names those of the key that choose the bucket (all by default).
    """

    spark: SparkSession
    path: str
    columns: str
    key: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()
    buckets: int = BUCKETS

    def folders(self) -> tuple[int, dict[int, str]]:
        """The last version, 0 before the first merge, and the folder of each bucket (at most ``buckets``)."""
        try:
            versions = self.spark.read.schema("bucket int, folder string, version long").parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        last = versions.agg(F.max("version")).first()[0] or 0
        return last, {r.bucket: r.folder for r in versions.where(F.col("version") == last).collect() if r.folder}

    def _rows(self, folders) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.columns)
        return self.spark.read.schema(self.columns).parquet(*sorted(folders))

    def read(self) -> DataFrame:
        return self._rows(self.folders()[1].values())

    def exists(self) -> bool:
        return self.folders()[0] > 0

    def merge(self, changes: DataFrame, result) -> None:
        """Merge ``changes``, at most one row per key, into the table.

        ``result(old, new)`` gives the row to keep as a struct of the table's
        columns, or null for none.  Both are structs; one of them is null if only the
        other has the key.  ``new`` has the columns of ``changes``.
        """
        bucket = F.pmod(F.xxhash64(*(self.bucket_by or self.key)), F.lit(self.buckets)).cast("int")
        changes = staged(changes.withColumn("_bucket", bucket), "changes")
        version, folders = self.folders()
        touched = [r[0] for r in changes.select("_bucket").distinct().collect()]
        old = self._rows([folders[b] for b in touched if b in folders])
        left = old.select(*(F.col(k).alias(f"_old_{k}") for k in self.key), F.struct(*old.columns).alias("_old"))
        right = changes.select(*self.key, F.struct(*[c for c in changes.columns if c != "_bucket"]).alias("_new"))
        same = [F.col(f"_old_{k}").eqNullSafe(F.col(k)) for k in self.key]
        kept = left.join(right, same, "full_outer").select(result(F.col("_old"), F.col("_new")).alias("_row"))
        names = self.spark.createDataFrame([], self.columns).schema
        rows = kept.where("_row is not null").select(*(F.col("_row")[f.name].cast(f.dataType).alias(f.name) for f in names))
        data = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(data)
        written = {r[0] for r in self.spark.read.parquet(data).select("_bucket").distinct().collect()} if touched else set()
        folders = {b: f for b, f in folders.items() if b not in touched} | {b: f"{data}/_bucket={b}" for b in written}
        listed = self.spark.createDataFrame(list(folders.items()) or [(0, "")], "bucket int, folder string")
        listed.coalesce(1).write.parquet(f"{self.path}/versions/version={version + 1}")


def newest(order: list[str]):
    """For ``merge``: the new row if it is greater by ``order`` than the stored one, else the stored one."""

    def result(old: Column, new: Column) -> Column:
        place = lambda row: F.struct(*(row[c] for c in order))
        return F.when(old.isNull() | (new.isNotNull() & (place(new) > place(old))), new).otherwise(old)

    return result
