"""Saved tables of which a refresh rewrites only the touched part.

Rows lie in buckets by a hash of their key.  A new version writes the buckets it
changes and then a manifest that names the newest version of every bucket.  Readers
follow the newest finished manifest, so they see the table before or after a
refresh and never a mixture; a refresh that breaks off changes nothing.
"""

from __future__ import annotations

import json
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.session import complete_tables

_BUCKET = "_bucket"


class BucketedTable:
    """The table kept in ``folder``, in ``buckets`` by ``key``; the number of
    buckets is fixed when the table is first written."""

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int | None = None):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def versions(self) -> dict[int, str]:
        """The folder of each bucket."""
        return {r["bucket"]: r["version"] for r in self._manifest()}

    def _manifest(self) -> list[Row]:
        """A row per bucket, with the schema of the table."""
        found = complete_tables(self.spark, f"{self.folder}/manifest-*")
        return self.spark.read.parquet(found[-1]).collect() if found else []

    @property
    def buckets(self) -> int:
        return len(self.versions()) or self._buckets

    def exists(self) -> bool:
        return bool(self.versions())

    def bucket_of(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        manifest = self._manifest()
        schema = T.StructType.fromJson(json.loads(manifest[0]["schema"]))
        wanted: dict[str, list[int]] = {}
        for row in manifest:
            if only is None or row["bucket"] in only:
                wanted.setdefault(row["version"], []).append(row["bucket"])
        parts = [self.spark.read.schema(schema).parquet(f"{self.folder}/{version}").where(F.col(_BUCKET).isin(numbers))
                 for version, numbers in sorted(wanted.items())]
        return reduce(DataFrame.unionByName, parts or [self.spark.createDataFrame([], schema)]).drop(_BUCKET)

    def replace(self, rows: DataFrame, only: list[int] | None = None) -> DataFrame:
        """Put ``rows`` in the place of the table, or of the buckets in ``only``
        (which must hold all of ``rows``), and return the table."""
        if only != []:
            version = f"rows-{time.time_ns():020d}"
            placed = rows.withColumn(_BUCKET, self.bucket_of(self.key))
            placed.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.folder}/{version}")
            versions = self.versions() or dict.fromkeys(range(self.buckets))
            versions |= dict.fromkeys(versions if only is None else only, version)
            schema = placed.schema.json()
            manifest = self.spark.createDataFrame([(b, v, schema) for b, v in versions.items()],
                                                  "bucket int, version string, schema string")
            manifest.coalesce(1).write.parquet(f"{self.folder}/manifest-{time.time_ns():020d}")
        return self.read()
