"""Streaming jobs over a landing folder.

Each job reads one table's files from ``tables_dir`` as a file stream, runs
it to completion with an available-now trigger (a scheduler would run the
same query continuously or on an interval), and returns the folded result.
State and outputs stay in one place per input folder, so a job that is started
again takes in only what has landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.domains.patient import CARE_EDGES, CLIENT_ROOT, LANDED_TABLES, PATIENT_ROOT, PATIENT_RULES, TREATMENT_DATES
from kinship.jobs.context import open_domain
from kinship.jobs.state import kept_folder
from kinship.operators.links import LINK_COLUMNS
from kinship.operators.master import conform_master
from kinship.plans.daily_run import with_link_counts
from kinship.streaming.activity_stream import read_activity, start_activity_stream
from kinship.streaming.current_view import read_current_view, start_current_view
from kinship.streaming.domain_stream import read_domain_state, start_domain_stream
from kinship.streaming.identity_stream import read_identities, start_identity_stream
from kinship.streaming.link_stream import apply_link_updates, read_link_updates, start_link_stream
from kinship.streaming.metadata_stream import start_metadata_stream, with_streamed_metadata


def landing_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None,
                   pattern: str | None = None) -> DataFrame:
    """A file stream over the files of ``folder`` matching ``pattern``
    (default ``<table>.parquet``), with the table's schema."""
    # In braces the name is a pattern too, which a stream takes for a file as well as for a folder of files.
    path = f"{folder.rstrip('/')}/{pattern or '{' + table + '.parquet}'}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def landing_streams(spark: SparkSession, folder: str, tables: tuple[str, ...],
                    max_files: int | None = None) -> dict[str, DataFrame]:
    """A file stream per table."""
    return {table: landing_stream(spark, folder, table, max_files) for table in tables}


def stream_home(spark: SparkSession, name: str, tables_dir: str, state_dir: str | None) -> str:
    """Where a stream keeps its output and checkpoint: under ``state_dir``, or
    else in the shared checkpoint folder, in one place for each input folder.  A
    later call goes on where the last one stopped."""
    return kept_folder(spark, "streams", f"{name}-3", tables_dir, state_dir)


def current_patient_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
    state_dir: str | None = None) -> DataFrame:
    """The current patient view maintained from landed extract files."""
    work = stream_home(spark, "current-patient-stream", tables_dir, state_dir)
    stream = landing_stream(spark, tables_dir, "patient", max_files)
    start_current_view(stream, "id", ["extract_ts", "last_modified"], f"{work}/out", f"{work}/checkpoint",
                       drop=("extract_ts",))
    return read_current_view(spark, f"{work}/out", "id")


def client_link_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
    state_dir: str | None = None) -> DataFrame:
    """Crosswalk upkeep for the private client feed as its rows arrive."""
    d = open_domain(spark, tables_dir)
    source = next(s for s in d.sources if s.root_table_name == "private_client")
    work = stream_home(spark, "client-link-stream", tables_dir, state_dir)
    stream = landing_stream(spark, tables_dir, source.root_table_name, max_files)
    start_link_stream(stream, source.uid_field, source.last_modified_ts_field, f"{work}/out", f"{work}/checkpoint")
    return apply_link_updates(d.links, read_link_updates(spark, f"{work}/out"), source.id)


def appointment_activity_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
    state_dir: str | None = None) -> DataFrame:
    """Per-patient appointment activity kept current as appointment extracts land."""
    work = stream_home(spark, "activity-stream", tables_dir, state_dir)
    stream = landing_stream(spark, tables_dir, "appointment", max_files)
    start_activity_stream(stream, f"{work}/out", f"{work}/checkpoint")
    return read_activity(spark, f"{work}/out")


def run_domain_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
    state_dir: str | None = None) -> DataFrame:
    """The daily run applied to all extracts as they land; returns the master
    after the last batch."""
    d = open_domain(spark, tables_dir)
    d.require_valid_registry()
    work = stream_home(spark, "domain-stream", tables_dir, state_dir)
    start_domain_stream(d, landing_streams(spark, tables_dir, LANDED_TABLES, max_files), f"{work}/out",
                        f"{work}/checkpoint")
    return read_domain_state(spark, f"{work}/out", initial=d.master)


def treatment_dates_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
                           state_dir: str | None = None) -> DataFrame:
    """Treatment dates of every master, kept current while patients, clients,
    appointments and assessments land.  Rows without a key do not count."""
    d = open_domain(spark, tables_dir)
    work = stream_home(spark, "treatment-dates-stream", tables_dir, state_dir)
    keys = {"patient": "id", "private_client": "client_id", "appointment": "id", "assessment": "id"}
    streams = {table: stream.where(F.col(keys[table]).isNotNull())
               for table, stream in landing_streams(spark, tables_dir, tuple(keys), max_files).items()}
    sources = [PATIENT_ROOT, CLIENT_ROOT]
    start_metadata_stream(d.views, d.master, d.links, streams, sources, list(CARE_EDGES), TREATMENT_DATES,
                          f"{work}/out", f"{work}/checkpoint")
    master = with_streamed_metadata(d.master, sources, TREATMENT_DATES, f"{work}/out")
    return master.select("id", *TREATMENT_DATES.field_names())


def identity_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
    state_dir: str | None = None) -> DataFrame:
    """Golden records, with their numbers of links, kept current as person records
    land; each batch resolves and writes only what its own rows change."""
    d = open_domain(spark, tables_dir)
    d.require_valid_registry()
    work = stream_home(spark, "identity-stream", tables_dir, state_dir)
    links, master = d.links.select(*LINK_COLUMNS), conform_master(d.master)
    roots = tuple(dict.fromkeys(s.root_table_name for s in d.sources))
    start_identity_stream(landing_streams(spark, tables_dir, roots, max_files), d.sources, d.views.defs, PATIENT_RULES,
                          links, master, f"{work}/out", f"{work}/checkpoint")
    links, master = read_identities(spark, f"{work}/out", links, master)
    return with_link_counts(master, links)
