"""The golden-record table: its schema, defaults and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Golden-record columns in table order with their Spark types.
MASTER_SCHEMA: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("nhs_number", "bigint"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("dob", "date"),
    ("post_code", "string"),
    ("email_address", "string"),
    ("treatment_start_date", "date"),
    ("latest_discharge_date", "date"),
    ("child_retention_date", "date"),
    ("adult_retention_date", "date"),
    ("age_at_treatment_start", "bigint"),
    ("is_deceased", "boolean"),
    ("date_of_death", "string"),
    ("is_mental_health_record", "boolean"),
    ("legal_hold", "boolean"),
    ("category", "string"),
    ("last_modified_ts", "timestamp_ntz"),
    ("last_modified_by", "string"),
    ("metadata_last_modified_ts", "timestamp_ntz"),
)
MASTER_COLUMNS: tuple[str, ...] = tuple(n for n, _ in MASTER_SCHEMA)

# Values a new golden record takes when nothing sets them.
MASTER_DEFAULTS: dict[str, object] = {"is_deceased": False, "is_mental_health_record": True, "legal_hold": False}

# Columns an older golden-record table carries into the current schema.
MIGRATED_COLUMNS: tuple[str, ...] = (
    "id", "nhs_number", "first_name", "last_name", "dob", "post_code", "email_address",
    "treatment_start_date", "latest_discharge_date", "child_retention_date", "adult_retention_date",
    "last_modified_ts", "last_modified_by",
)


def conform_master(df: DataFrame, defaults: bool = True) -> DataFrame:
    """Select the master columns in table order; missing columns take their
    default (or NULL) with the declared type."""
    cols = []
    for name, dtype in MASTER_SCHEMA:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            value = MASTER_DEFAULTS.get(name) if defaults else None
            cols.append(F.lit(value).cast(dtype).alias(name))
    return df.select(*cols)


def master_migrate(previous: DataFrame) -> DataFrame:
    """Carry an older master into the current schema, keeping ids.

    The migrated columns are copied unchanged; every other column takes its
    default regardless of the input (flags false/true/false, the rest NULL).
    Repeated rows stay repeated: this is a projection, with no shuffle.
    """
    return conform_master(previous.select(*[c for c in MIGRATED_COLUMNS if c in previous.columns]))


def empty_master(spark) -> DataFrame:
    schema = ", ".join(f"{n} {t}" for n, t in MASTER_SCHEMA)
    return spark.createDataFrame([], schema)
