"""Tag- and role-driven masking of personal data.

A column carries a tag (from an explicit map, or from ``StructField.metadata``
under ``pii_tag``).  The mask for a column depends on its type and tag; a
reader holding a bypass role for that type sees the clear value.  Roles are
arguments: the result is a masked copy of the data, resolved while building
the plan (one ``select``), so it works on batch and streaming frames alike.

Matching and keys use clear values; apply masks last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.functions import masks

# Tag values a column may carry.
ALLOWED_TAGS: frozenset[str] = frozenset({
    "DEFAULT", "DEFAULT_INITIAL", "DEFAULT_KEEPLENGTH", "DEFAULT_EMAIL", "DEFAULT_DATE", "DEFAULT_FULLNAME",
    "DEFAULT_FIRSTNAME", "DEFAULT_LASTNAME", "DEFAULT_POSTCODE", "DEFAULT_NHSNUMBER",
})
# Tags whose numeric columns show 0.
NUMBER_ZERO_TAGS: frozenset[str] = frozenset({
    "DEFAULT", "DEFAULT_NHSNUMBER", "DEFAULT_EMAIL", "DEFAULT_FULLNAME", "DEFAULT_FIRSTNAME", "DEFAULT_LASTNAME",
    "DEFAULT_DATE", "DEFAULT_POSTCODE",
})

TAG_METADATA_KEY = "pii_tag"


@dataclass(frozen=True)
class MaskingPolicy:
    """Bypass roles per column type.

    ``string_roles`` see clear strings; ``number_roles`` clear numbers and,
    with ``date_roles``, dates; ``timestamp_roles`` clear timestamps.  A
    database role in ``number_database_roles`` (or ``date_database_roles``)
    also bypasses number (date) masks.  ``pass_unknown`` lets a tag with no
    mask for its type through in clear; by default such a column gets the
    type's DEFAULT mask.
    """

    string_roles: frozenset[str] = frozenset({"UNMASKED_TEXT"})
    number_roles: frozenset[str] = frozenset({"UNMASKED_VALUES"})
    date_roles: frozenset[str] = frozenset({"UNMASKED_VALUES"})
    timestamp_roles: frozenset[str] = frozenset({"UNMASKED_VALUES"})
    number_database_roles: frozenset[str] = frozenset({"UNMASKED_LOADER"})
    date_database_roles: frozenset[str] = frozenset({"UNMASKED_LOADER"})
    pass_unknown: bool = False


DEFAULT_POLICY = MaskingPolicy()


def tags_from_metadata(df: DataFrame) -> dict[str, str]:
    """Tags stored in the schema's field metadata."""
    return {f.name: f.metadata[TAG_METADATA_KEY] for f in df.schema.fields if TAG_METADATA_KEY in f.metadata}


def with_tags(df: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Attach tags as field metadata (kept by select, alias and Parquet)."""
    return df.select(*[F.col(c).alias(c, metadata={TAG_METADATA_KEY: tags[c]}) if c in tags else F.col(c)
                       for c in df.columns])


def _is_number(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType,
                          T.DoubleType))


def mask_column(col: Column, dtype: T.DataType, tag: str, role: str | None, database_roles=frozenset(),
                policy: MaskingPolicy = DEFAULT_POLICY) -> Column:
    """The masked expression for one column (or the column itself on bypass)."""
    if tag not in ALLOWED_TAGS:
        raise ValueError(f"unknown masking tag {tag!r}")
    db = frozenset(database_roles)
    if isinstance(dtype, T.StringType):
        if role in policy.string_roles:
            return col
        if tag == "DEFAULT_INITIAL":
            return masks.mask_string_initial(col)
        if tag != "DEFAULT" and policy.pass_unknown:
            return col
        return masks.mask_string_default(col)
    if _is_number(dtype):
        if role in policy.number_roles or db & policy.number_database_roles:
            return col
        if tag == "DEFAULT_KEEPLENGTH":
            return masks.mask_number_keep_length(col, dtype)
        if tag not in NUMBER_ZERO_TAGS and policy.pass_unknown:
            return col
        return masks.mask_number_zero(col, dtype)
    if isinstance(dtype, T.DateType):
        if role in policy.date_roles or db & policy.date_database_roles:
            return col
        return masks.mask_date(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if role in policy.timestamp_roles:
            return col
        return masks.mask_timestamp(col, dtype)
    return col


def mask_table(df: DataFrame, tags: dict[str, str] | None = None, role: str | None = None,
               database_roles=frozenset(), policy: MaskingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Mask every tagged column of ``df`` for a reader with ``role``.

    ``tags`` maps column names to tags; columns tagged in the schema metadata
    are masked too.  Untagged columns pass through unchanged.
    """
    all_tags = tags_from_metadata(df)
    all_tags.update(tags or {})
    unknown = [c for c in all_tags if c not in df.columns]
    if unknown:
        raise ValueError(f"tagged columns not in the table: {unknown}")
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        mask_column(F.col(c), types[c], all_tags[c], role, database_roles, policy).alias(c) if c in all_tags
        else F.col(c)
        for c in df.columns
    ])
