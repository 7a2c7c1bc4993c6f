"""Batch jobs that write tables: show tables, exports, quarantines, history.

Each job parses pages once (through :class:`ListingBuild`), writes its main
table, and derives exports from the written table rather than from the
lineage, so a lost executor never forces the HTML to be parsed again.

Output folders are given by the caller.  The registered queries of this
module write into a fresh folder under the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.plans import events as ev
from showbill.plans import shows as sh
from showbill.plans.listings import METRO_LAYOUTS, ListingBuild
from showbill.plans.sinks import (
    SHOW_EXPORT_COLUMNS,
    export_csv,
    latest_run,
    new_run_folder,
    path_exists,
    read_csv_export,
    replace_partitions,
    write_table,
)
from showbill.sources import pages as pg
from showbill.sources.tables import EVENT_RESPONSES, Inputs

# ---------------------------------------------------------------------------
# Show tables with exports and quarantine


def run_metro_job(inputs: Inputs, out_dir: str, year: int = tx.SHOW_YEAR, **interest) -> dict[str, str]:
    """Write metro shows, their rejects, and CSV exports of all and top shows.

    Folders under ``out_dir``: ``shows`` (Parquet, by snapshot_id),
    ``rejects`` (cards missing required fields, with reasons), ``shows_csv``
    and ``top_shows_csv``.  ``year`` is that of the page dates; ``interest``
    (max_cost, skip_weekday, terms) says which shows are top shows.
    """
    spark = inputs.spark
    build = ListingBuild(inputs, METRO_LAYOUTS)
    paths = {name: os.path.join(out_dir, name) for name in ("shows", "rejects", "shows_csv", "top_shows_csv")}
    write_table(sh.metro_shows_df(build, year), paths["shows"], ["snapshot_id"])
    write_table(build.rejects(), paths["rejects"])
    shows = spark.read.parquet(paths["shows"])
    export_csv(shows, paths["shows_csv"], SHOW_EXPORT_COLUMNS)
    export_csv(sh.top_shows_of(shows, **interest), paths["top_shows_csv"], SHOW_EXPORT_COLUMNS)
    return paths


CLUB930_EXPORT_COLUMNS = ["row_index", "name", "openers", "date", "doors", "cost", "genres", "rel_artists"]
CRADLE_EXPORT_COLUMNS = [
    "row_index", "name", "date", "cost", "location", "advanced_cost", "dayof_cost", "genres", "rel_artists",
]


def run_club930_job(inputs: Inputs, out_dir: str) -> dict[str, str]:
    """Write nine_thirty shows, their rejects and a CSV export."""
    spark = inputs.spark
    build = ListingBuild(inputs, ("nine_thirty",))
    rows = sh.enriched_listings(build, "exact", ("nine_thirty",), index="page")
    table = rows.select(
        *sh.KEY, "row_index", "name", "openers", "date", "doors", "cost", "genres", F.col("rel_top").alias("rel_artists")
    )
    paths = {name: os.path.join(out_dir, name) for name in ("shows", "rejects", "shows_csv")}
    write_table(table, paths["shows"])
    write_table(build.rejects(), paths["rejects"])
    export_csv(spark.read.parquet(paths["shows"]), paths["shows_csv"], CLUB930_EXPORT_COLUMNS)
    return paths


def run_cradle_job(inputs: Inputs, out_dir: str) -> dict[str, str]:
    """Write cats_cradle shows (sold-out dropped) and a CSV export."""
    spark = inputs.spark
    build = ListingBuild(inputs, ("cats_cradle",))
    paths = {name: os.path.join(out_dir, name) for name in ("shows", "rejects", "shows_csv")}
    write_table(sh.cradle_shows_df(build), paths["shows"])
    write_table(build.rejects(), paths["rejects"])
    export_csv(spark.read.parquet(paths["shows"]), paths["shows_csv"], CRADLE_EXPORT_COLUMNS)
    return paths


def run_quarantine_job(inputs: Inputs, out_dir: str) -> dict[str, str]:
    """Write unusable fetches, corrupt API bodies as received, requests without events, and rejected API events."""
    names = ("fetch_rejects", "corrupt_responses", "empty_responses", "event_rejects")
    paths = {name: os.path.join(out_dir, name) for name in names}
    write_table(pg.fetch_rejects(inputs.site_pages), paths["fetch_rejects"])
    decoded = ev.decode_responses(inputs.event_responses).drop("events", "total")
    write_table(decoded.where(F.col("status") == "corrupt"), paths["corrupt_responses"])
    write_table(decoded.where(F.col("status").isin("null", "empty")).drop("body"), paths["empty_responses"])
    write_table(ev.ticketed_event_rejects(inputs.event_responses), paths["event_rejects"])
    return paths


def merge_ticketed_events(responses: DataFrame, table_dir: str, run_id: int | None = None) -> None:
    """Merge the events of ``responses`` into the table of current events, latest fetch winning.

    Every merge writes the whole table as a new run beside the previous one,
    which stays current until the new one is complete.  The latest version of
    an event does not depend on the order of merges, so batches may be
    replayed or reordered.
    """
    spark = responses.sparkSession
    events = ev.response_events(responses).where(F.size("errors") == 0)
    if path_exists(spark, table_dir):
        events = events.unionByName(current_events(spark, table_dir), allowMissingColumns=True)
    run_id = time.time_ns() // 1000 if run_id is None else run_id
    ev.latest_event_versions(events).write.parquet(os.path.join(table_dir, f"run={run_id}"))


def current_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events table that :func:`merge_ticketed_events` keeps."""
    run = latest_run(spark, table_dir)
    if run is None:
        return ev.latest_event_versions(ev.response_events(spark.createDataFrame([], EVENT_RESPONSES)))
    return spark.read.parquet(run)


def ticketed_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every ticketing event id, merged state by state into an events table."""
    table = os.path.join(new_run_folder(spark, "ticketed-events-table"), "events")
    responses = Inputs(spark, data_dir).event_responses
    even = F.pmod(F.xxhash64("state_code"), F.lit(2)) == 0
    for batch in (responses.where(even), responses.where(~even)):
        merge_ticketed_events(batch, table)
    return current_events(spark, table).drop("event_pos")


def run_events_job(inputs: Inputs, table_dir: str, states: list[str], start: str, end: str, run_id: int | None = None) -> None:
    """Add every US music event of ``states`` that starts from ``start`` up to, not including, ``end``.

    Events of earlier requests stay, and those asked for again are replaced.
    The table is written as a new run beside the previous one.
    """
    wanted = ev.requested_events(inputs.event_catalog, states, F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    table = wanted.select("event_id", "state_code", "start_ts", *ev.flatten_event_struct(F.col("event")))
    before = latest_run(inputs.spark, table_dir)
    if before is not None:
        table = table.unionByName(inputs.spark.read.parquet(before).join(table.select("event_id"), "event_id", "left_anti"))
    run_id = time.time_ns() // 1000 if run_id is None else run_id
    table.write.parquet(os.path.join(table_dir, f"run={run_id}"))


def requested_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events table that :func:`run_events_job` keeps."""
    return spark.read.parquet(latest_run(spark, table_dir))


def shows_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All metro shows written as a CSV folder, read back as text columns."""
    out = new_run_folder(spark, "shows-csv")
    paths = run_metro_job(Inputs(spark, data_dir), out)
    return read_csv_export(spark, paths["shows_csv"], SHOW_EXPORT_COLUMNS)


def top_shows_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows of interest written as a CSV folder (with their metro row_index), read back."""
    out = new_run_folder(spark, "top-shows-csv")
    paths = run_metro_job(Inputs(spark, data_dir), out)
    return read_csv_export(spark, paths["top_shows_csv"], SHOW_EXPORT_COLUMNS)


def club930_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """nine_thirty shows written as a CSV folder, read back as text columns."""
    paths = run_club930_job(Inputs(spark, data_dir), new_run_folder(spark, "club930-csv"))
    return read_csv_export(spark, paths["shows_csv"], CLUB930_EXPORT_COLUMNS)


def cradle_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """cats_cradle shows written as a CSV folder, read back as text columns."""
    paths = run_cradle_job(Inputs(spark, data_dir), new_run_folder(spark, "cradle-csv"))
    return read_csv_export(spark, paths["shows_csv"], CRADLE_EXPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Show history: sightings per snapshot, merged idempotently

HISTORY_KEY = ["venue_id", "name_key", "clean_date"]


def show_sightings(shows: DataFrame) -> DataFrame:
    """One sighting per show key and snapshot (its smallest card_pos row)."""
    keyed = shows.withColumn("name_key", tx.name_key("name")).where(
        F.col("name_key").isNotNull() & F.col("clean_date").isNotNull()
    )
    first = keyed.groupBy("snapshot_id", *HISTORY_KEY).agg(F.min(F.struct("card_pos", "cost", "clean_cost")).alias("v"))
    return first.select("snapshot_id", *HISTORY_KEY, "v.card_pos", "v.cost", "v.clean_cost")


def merge_show_history(shows: DataFrame, history_path: str, snapshots: DataFrame) -> None:
    """Replace the sightings of all ``snapshots`` (snapshot_id) by those in ``shows``.

    The table is partitioned by snapshot_id.  Each merged snapshot also gets a
    row without a show, so that one that has no shows any more is replaced too.
    Re-running a snapshot is idempotent, and the summary does not depend on
    how snapshots are batched or ordered.
    """
    merged = show_sightings(shows).join(snapshots, "snapshot_id", "left_semi")
    marks = snapshots.select("snapshot_id").distinct()
    replace_partitions(merged.unionByName(marks, allowMissingColumns=True), history_path, ["snapshot_id"])


def show_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Summary per show key: first and last snapshot, times seen, latest price."""
    # Partition discovery infers a narrower type; snapshot ids are bigint.
    sightings = spark.read.parquet(history_path).withColumn("snapshot_id", F.col("snapshot_id").cast("bigint"))
    sightings = sightings.where(F.col("name_key").isNotNull())
    latest = F.max(F.struct("snapshot_id", (-F.col("card_pos")).alias("neg_pos"), "cost", "clean_cost"))
    summary = sightings.groupBy(*HISTORY_KEY).agg(
        F.min("snapshot_id").alias("first_snapshot"),
        F.max("snapshot_id").alias("last_snapshot"),
        F.count(F.lit(1)).cast("int").alias("times_seen"),
        latest.alias("v"),
    )
    return summary.select(
        *HISTORY_KEY, "first_snapshot", "last_snapshot", "times_seen", F.col("v.cost").alias("cost"), F.col("v.clean_cost").alias("clean_cost")
    )


def show_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro shows of every snapshot merged into a show history table."""
    path = os.path.join(new_run_folder(spark, "show-history"), "sightings")
    merge_show_history(sh.metro_shows(spark, data_dir), path, Inputs(spark, data_dir).site_pages.select("snapshot_id"))
    return show_history(spark, path)


# ---------------------------------------------------------------------------
# Incremental rebuild of metro shows

INCREMENTAL_COLUMNS = ["snapshot_id", "venue_id", "card_pos", "row_index", "name", "clean_cost", "clean_date", "weekday"]


def _latest_marks(spark: SparkSession, marks_path: str) -> DataFrame | None:
    if not path_exists(spark, marks_path):
        return None
    marks = spark.read.parquet(marks_path).withColumn("snapshot_id", F.col("snapshot_id").cast("bigint"))
    newest = marks.agg(F.max("run").alias("run"))
    return marks.join(newest, "run").drop("run")


def run_incremental_metro(inputs: Inputs, state_dir: str, run_id: int | None = None) -> None:
    """Rebuild metro shows only for snapshots whose pages changed since the last run.

    State under ``state_dir``: ``shows`` (partitioned by snapshot_id and the
    run that built it) and ``marks`` (per run, the page count, latest fetch
    time and building run of every snapshot).  A run writes the changed
    snapshots' rows beside the old ones first and its marks last; the marks are
    the commit.  After a stop before them the previous marks still name the
    previous rows, so the table stays whole, and the next run rebuilds the
    same snapshots again.
    """
    spark = inputs.spark
    run_id = run_id if run_id is not None else time.time_ns() // 1000
    shows_path = os.path.join(state_dir, "shows")
    marks_path = os.path.join(state_dir, "marks")
    signature = inputs.site_pages.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("fetched_at").alias("last_fetch")
    )
    previous = _latest_marks(spark, marks_path)
    if previous is None:
        changed = signature
        kept_marks = None
    else:
        same = ["snapshot_id", "rows", "last_fetch"]
        changed = signature.join(previous.select(*same), same, "left_anti")
        kept_marks = previous.join(changed.select("snapshot_id"), "snapshot_id", "left_anti")
    changed_ids = changed.select("snapshot_id")

    scoped = inputs.replace(site_pages=inputs.site_pages.join(changed_ids, "snapshot_id", "left_semi"))
    rebuilt = sh.metro_shows_df(ListingBuild(scoped, METRO_LAYOUTS))
    tagged = rebuilt.select(*INCREMENTAL_COLUMNS).withColumn("built_by", F.lit(run_id))
    replace_partitions(tagged, shows_path, ["snapshot_id", "built_by"])
    new_marks = changed.withColumn("built_by", F.lit(run_id))
    if kept_marks is not None:
        new_marks = kept_marks.unionByName(new_marks)
    new_marks.write.mode("overwrite").parquet(os.path.join(marks_path, f"run={run_id}"))


def incremental_shows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current metro shows table kept by :func:`run_incremental_metro`."""
    marks = _latest_marks(spark, os.path.join(state_dir, "marks"))
    # Partition discovery infers narrower types.
    shows = spark.read.parquet(os.path.join(state_dir, "shows"))
    shows = shows.withColumns({c: F.col(c).cast("bigint") for c in ("snapshot_id", "built_by")})
    current = shows.join(marks.select("snapshot_id", "built_by"), ["snapshot_id", "built_by"])
    return current.select(*INCREMENTAL_COLUMNS)


def incremental_metro_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro shows kept up to date by incremental runs over the landed pages."""
    state = new_run_folder(spark, "incremental-metro")
    run_incremental_metro(Inputs(spark, data_dir), state)
    return incremental_shows(spark, state)
