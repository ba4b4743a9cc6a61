"""Several extracts as one stream, and the tables they add up to.

The extracts' streams are joined into one, a row naming its table and holding
its columns in a struct.  So one checkpoint covers them all, and a micro-batch
takes in rows of any of them together.  A versioned extract is kept as its
newest versions only: a batch reads those and its own rows, not the history.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.operators.snapshot import latest_snapshot
from kinship.session import materialize
from kinship.sources.catalog import ViewDef
from kinship.streaming.sinks import BATCH_COL

TABLE_COL = "extract"


def one_stream(streams: Mapping[str, DataFrame]) -> DataFrame:
    """All streams in one: the table's name and a struct column per table, null
    for rows of the others."""
    return reduce(DataFrame.unionByName, [
        stream.select(F.lit(table).alias(TABLE_COL),
                      *[(F.struct("*") if other == table else F.lit(None).cast(s.schema)).alias(other)
                        for other, s in streams.items()])
        for table, stream in streams.items()])


@dataclass
class Landing:
    """The landed extracts under ``folder``; ``views`` tell which are versioned."""

    spark: SparkSession
    folder: str
    views: Mapping[str, ViewDef]

    def take(self, batch: DataFrame, batch_id: int, previous: int | None) -> tuple[dict, dict]:
        """Save a batch and return, by table, all rows that count and the rows
        that are new.  ``previous`` is the last completed batch before it.

        Of a versioned extract the newest versions as of ``previous`` count
        with every new row; of other tables all rows landed so far."""
        landed = f"{self.folder}/landed"
        batch.write.mode("overwrite").partitionBy(TABLE_COL).parquet(f"{landed}/{BATCH_COL}={batch_id}")
        schema = T.StructType([*batch.schema.fields, T.StructField(BATCH_COL, T.LongType())])
        rows = self.spark.read.schema(schema).parquet(landed).where(F.col(BATCH_COL) <= batch_id)
        versioned = {v.table: v for v in self.views.values() if v.versioned}
        tables, new = {}, {}
        for table in [c for c in batch.columns if c != TABLE_COL]:
            of_table = rows.where(F.col(TABLE_COL) == table)
            new[table] = of_table.where(F.col(BATCH_COL) == batch_id).select(f"{table}.*")
            view = versioned.get(table)
            if view is None:
                tables[table] = of_table.select(f"{table}.*")
                continue
            tables[table] = new[table]
            if previous is not None:
                tables[table] = self.spark.read.parquet(self._newest(table, previous)).unionByName(new[table])
            materialize(latest_snapshot(tables[table], [view.key], [view.load_ts, view.business_ts]),
                        self._newest(table, batch_id))
        return tables, new

    def _newest(self, table: str, batch_id: int) -> str:
        return f"{self.folder}/newest/{table}/{BATCH_COL}={batch_id}"
