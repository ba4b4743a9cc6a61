"""Checks on landed extracts and on configuration.

Length validation is a single narrow pass over each table (no shuffle): every
row yields an array of its violations, which is exploded.  Profiles and churn
measures are aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.operators.snapshot import latest_snapshot


def _violations_array(limits: dict[str, int]):
    return F.array(*[
        F.when(F.length(F.col(c)) > F.lit(n),
               F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).cast("int").alias("value_length")))
        for c, n in limits.items()
    ])


def length_violations(df: DataFrame, table_name: str, limits: dict[str, int], id_col: str = "id",
                      ts_col: str = "extract_ts") -> DataFrame:
    """One row per input row and column whose value is longer than its limit
    (characters, i.e. code points).  NULL never violates."""
    v = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(ts_col).alias("extract_ts"),
                  _violations_array(limits).alias("_v"))
    v = v.select("id", "extract_ts", F.explode("_v").alias("_x")).where(F.col("_x").isNotNull())
    return v.select(F.lit(table_name).alias("table_name"), "id", "extract_ts", "_x.column_name", "_x.value_length")


def _within(limits: dict[str, int]) -> Column:
    ok = F.lit(True)
    for c, n in limits.items():
        ok = ok & F.coalesce(F.length(F.col(c)) <= F.lit(n), F.lit(True))
    return ok


def clean_rows(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows with no violating value: the remainder passed on to current views."""
    return df.where(_within(limits))


def rejected_rows(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """The other rows, whole."""
    return df.where(~_within(limits))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls and exact distinct non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"n_{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `n_{c}`, `d_{c}`" for c in df.columns)
    long_ = wide.selectExpr("_rows", f"stack({len(df.columns)}, {stack}) as (column_name, null_count, distinct_count)")
    return long_.select(F.lit(table_name).alias("table_name"), "column_name",
                        F.col("_rows").cast("bigint").alias("row_count"),
                        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
                        F.col("distinct_count").cast("bigint").alias("distinct_count"))


def version_churn(df: DataFrame, table_name: str, key: str = "id", load_ts: str = "extract_ts",
                  business_ts: str = "last_modified") -> DataFrame:
    """Repeated rows, null keys, multi-version keys and stale current versions."""
    totals = df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(F.col(key)).alias("id_count"),
                    F.sum(F.col(key).isNull().cast("long")).alias("null_id_rows"))
    distinct_rows = df.distinct()
    distinct_total = distinct_rows.agg(F.count(F.lit(1)).alias("_distinct"))
    per_id = (distinct_rows.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("_versions"), F.max(business_ts).alias("_max_bt")))
    current = latest_snapshot(df.where(F.col(key).isNotNull()), [key], [load_ts, business_ts]) \
        .select(key, F.col(business_ts).alias("_cur_bt"))
    j = per_id.join(current, key)
    stale = F.col("_max_bt").isNotNull() & (F.col("_cur_bt").isNull() | (F.col("_cur_bt") < F.col("_max_bt")))
    per = j.agg(F.sum((F.col("_versions") >= 2).cast("long")).alias("multi_version_ids"),
                F.sum(stale.cast("long")).alias("stale_current_ids"))
    # Three one-row aggregates combined by a union and a final aggregate.
    parts = {"row_count": totals, "id_count": totals, "null_id_rows": totals, "_distinct": distinct_total,
             "multi_version_ids": per, "stale_current_ids": per}
    frames = []
    for src in (totals, distinct_total, per):
        frames.append(src.select(*[(F.col(c) if parts[c] is src else F.lit(None)).cast("bigint").alias(c)
                                   for c in parts]))
    out = frames[0].unionByName(frames[1]).unionByName(frames[2]).agg(*[F.max(c).alias(c) for c in parts])
    return out.select(F.lit(table_name).alias("table_name"),
                      F.col("row_count").cast("bigint"), F.col("id_count").cast("bigint"),
                      F.coalesce("null_id_rows", F.lit(0)).cast("bigint").alias("null_id_rows"),
                      (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
                      F.coalesce("multi_version_ids", F.lit(0)).cast("bigint").alias("multi_version_ids"),
                      F.coalesce("stale_current_ids", F.lit(0)).cast("bigint").alias("stale_current_ids"))


REQUIRED_SETTINGS = ("name", "enabled", "priority", "root_table_name", "uid_field", "last_modified_ts_field")
FIELD_SETTINGS = ("uid_field", "last_modified_ts_field", "nhs_number_field", "first_name_field", "last_name_field",
                  "dob_field", "post_code_field", "email_address_field")


def validate_registry(registry: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Problems in a source registry, one row per (source_id, field, problem).

    ``table_columns`` lists (table_name, column_name) of the tables a root may
    name; column names compare case-insensitively.
    """
    types = {f.name: f.dataType.simpleString() for f in registry.schema.fields}
    missing = F.array(*[
        F.when(F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "") if types.get(c) == "string"
               else F.col(c).isNull(), F.lit(c))
        for c in REQUIRED_SETTINGS
    ])
    miss = (registry.select(F.col("id").alias("source_id"), F.explode(missing).alias("field"))
            .where(F.col("field").isNotNull()).withColumn("problem", F.lit("missing")))
    tables = table_columns.select(F.col("table_name").alias("_t")).distinct()
    unknown_table = (registry.where(F.col("root_table_name").isNotNull() & (F.trim("root_table_name") != ""))
                     .join(tables, F.col("root_table_name") == F.col("_t"), "left_anti")
                     .select(F.col("id").alias("source_id"), F.lit("root_table_name").alias("field"),
                             F.lit("unknown_table").alias("problem")))
    fields = registry.select(
        F.col("id").alias("source_id"), "root_table_name",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in FIELD_SETTINGS]))
        .alias("_f")).select("source_id", "root_table_name", "_f.field", "_f.value").where(F.col("value").isNotNull())
    cols = table_columns.select(F.col("table_name").alias("_t"), F.lower("column_name").alias("_c"))
    unknown_col = (fields.join(cols, (F.col("root_table_name") == F.col("_t")) & (F.lower("value") == F.col("_c")),
                               "left_anti")
                   .select("source_id", "field", F.lit("unknown_column").alias("problem")))
    enabled = registry.where(F.coalesce(F.col("enabled"), F.lit(False)) & F.col("priority").isNotNull())
    dup_prio = (enabled.groupBy("priority").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    dup = (enabled.join(dup_prio, "priority", "left_semi")
           .select(F.col("id").alias("source_id"), F.lit("priority").alias("field"),
                   F.lit("duplicate_priority").alias("problem")))
    return miss.unionByName(unknown_table).unionByName(unknown_col).unionByName(dup) \
        .select(F.col("source_id").cast("bigint"), "field", "problem")


class InvalidRegistry(ValueError):
    """Raised to stop a run when the source registry has problems."""


def require_valid_registry(problems: DataFrame) -> None:
    """Stop the run when any problem is found (the registry has a row per source)."""
    found = problems.collect()
    if found:
        raise InvalidRegistry("source registry problems: " + "; ".join(
            f"source {r['source_id']} {r['field']}: {r['problem']}" for r in found))
