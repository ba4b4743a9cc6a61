"""Column mask expressions.

Each function returns a Spark Column built from built-in functions, so masks
run inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Text shown in place of a masked string.
MASKED_TEXT = "***MASKED***"
# Value shown in place of a masked date, and of a masked timestamp.
MASKED_DATE = "1900-01-01"
MASKED_TIMESTAMP = "1900-01-01 00:00:00"

# Word delimiters of the initial mask: whitespace and ASCII punctuation other
# than apostrophe, backtick and '=' (a Java regex character class).
INITIAL_DELIMITERS = r"[\s!\"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~]"


def mask_string_default(col: Column) -> Column:
    """``***MASKED***`` for every value, NULL included."""
    return F.lit(MASKED_TEXT)


def mask_string_initial(col: Column, delimiters: str = INITIAL_DELIMITERS) -> Column:
    """Capitalise each word, then replace every ``[a-z0-9]`` with ``*``.

    Words start at the beginning of the value and after each delimiter.  The
    value is split into code points (``(?s).`` matches a whole surrogate pair),
    each word-initial character is upper-cased and the rest lower-cased.  NULL
    stays NULL.  A character that a change of case would turn into several
    (upper-cased sharp s) stays as it is, so the length is kept.
    """
    chars = F.regexp_extract_all(col, F.lit("(?s)."), 0)

    def cased_character(c: Column, i: Column) -> Column:
        starts = (i == 0) | F.element_at(chars, F.greatest(i, F.lit(1))).rlike("^" + delimiters + "$")
        changed = F.when(starts, F.upper(c)).otherwise(F.lower(c))
        return F.when(F.char_length(changed) == 1, changed).otherwise(c)

    cased = F.transform(chars, cased_character)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(F.array_join(cased, ""), "[a-z0-9]", "*"))


def mask_number_zero(col: Column, dtype: DataType | str = "bigint") -> Column:
    """0 for every value, NULL included."""
    return F.lit(0).cast(dtype)


def mask_number_keep_length(col: Column, dtype: DataType | str = "bigint") -> Column:
    """Keep the first and last character of the decimal text and zero the rest.

    Two characters or fewer give the first character then ``0`` (42 -> 40,
    7 -> 70); a minus sign counts as a character (-123 -> -003 = -3).
    NULL stays NULL.
    """
    s = col.cast("string")
    n = F.length(s)
    short = F.concat(F.substring(s, 1, 1), F.lit("0"))
    long_ = F.concat(F.substring(s, 1, 1), F.repeat(F.lit("0"), n - 2), F.substring(s, -1, 1))
    return F.when(col.isNull(), F.lit(None).cast(dtype)).otherwise(
        F.when(n <= 2, short).otherwise(long_).cast(dtype))


def mask_date(col: Column) -> Column:
    """1900-01-01 for every value, NULL included."""
    return F.lit(MASKED_DATE).cast("date")


def mask_timestamp(col: Column, dtype: DataType | str = "timestamp_ntz") -> Column:
    """1900-01-01 00:00:00 for every value, NULL included."""
    return F.lit(MASKED_TIMESTAMP).cast(dtype)
