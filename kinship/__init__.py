"""kinship: master data and entity resolution on Apache Spark.

The library reduces versioned extracts to current snapshots, links records
from several source systems to one stable identity through ordered exact-match
rules, keeps a golden record per identity, derives per-identity metadata from
configured joins and aggregates, and masks personal data by column tag and
reader role.  Every operator is a function from DataFrames to DataFrames built
from Spark's own functions, so Catalyst plans and distributes the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
