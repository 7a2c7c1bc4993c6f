"""Command line for the scheduled jobs.

    python -m showbill metro      --data DIR --out DIR   # metro shows, rejects, CSV exports
    python -m showbill club930    --data DIR --out DIR   # nine_thirty shows and CSV
    python -m showbill cradle     --data DIR --out DIR   # cats_cradle shows and CSV
    python -m showbill quarantine --data DIR --out DIR   # unusable fetches and API bodies
    python -m showbill history    --data DIR --out DIR   # merge metro shows into the history
    python -m showbill incremental --data DIR --out DIR  # rebuild changed snapshots only
    python -m showbill stream-listings --data DIR --out DIR [--continuous]
    python -m showbill stream-events   --data DIR --out DIR [--continuous]

``--data`` is a folder of landed tables (``<table>.parquet``); for the stream
commands it is the landing folder that receives new files.  ``--out`` is the
job's output (and, for streams, checkpoint) folder.  Session settings come from
``spark-submit`` / the cluster; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import os

from showbill.functions.text import GENRE_TERMS, SHOW_YEAR
from showbill.plans import jobs, shows
from showbill.session import build_session
from showbill.sources.tables import Inputs, read_table
from showbill.streaming import jobs as streams


def _history(inputs: Inputs, out: str) -> None:
    metro = shows.metro_shows(inputs.spark, inputs.data_dir)
    jobs.merge_show_history(metro, os.path.join(out, "sightings"), inputs.site_pages.select("snapshot_id"))
    jobs.show_history(inputs.spark, os.path.join(out, "sightings")).write.mode("overwrite").parquet(
        os.path.join(out, "summary")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="showbill", description="Run a showbill job.")
    parser.add_argument(
        "job",
        choices=[
            "metro",
            "club930",
            "cradle",
            "quarantine",
            "history",
            "incremental",
            "merge-events",
            "events",
            "stream-listings",
            "stream-events",
        ],
    )
    parser.add_argument("--data", required=True, help="folder of landed tables, or the landing folder for streams")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--continuous", action="store_true", help="keep a stream running instead of draining it")
    parser.add_argument("--year", type=int, default=SHOW_YEAR, help="year of the page dates (metro)")
    parser.add_argument("--max-cost", type=float, default=shows.TOP_MAX_COST, help="price cap of top shows (metro)")
    parser.add_argument("--skip-weekday", default=shows.TOP_SKIP_WEEKDAY, help="weekday label left out of top shows (metro)")
    parser.add_argument("--genres", nargs="+", default=list(GENRE_TERMS), help="genre terms of top shows (metro)")
    parser.add_argument("--states", nargs="+", help="two-letter states (events)")
    parser.add_argument("--start", help="first start time, e.g. 2023-05-01 (events)")
    parser.add_argument("--end", help="start time from which events are left out (events)")
    args = parser.parse_args(argv)
    if args.job == "events" and not (args.states and args.start and args.end):
        parser.error("events needs --states, --start and --end")

    spark = build_session(master=args.master)
    inputs = Inputs(spark, args.data)
    batch_jobs = {
        "metro": lambda data, out: jobs.run_metro_job(
            data, out, args.year, max_cost=args.max_cost, skip_weekday=args.skip_weekday, terms=tuple(args.genres)
        ),
        "club930": jobs.run_club930_job,
        "cradle": jobs.run_cradle_job,
        "quarantine": jobs.run_quarantine_job,
        "history": _history,
        "incremental": jobs.run_incremental_metro,
        "merge-events": lambda data, out: jobs.merge_ticketed_events(data.event_responses, out),
        "events": lambda data, out: jobs.run_events_job(data, out, args.states, args.start, args.end),
    }
    if args.job in batch_jobs:
        batch_jobs[args.job](inputs, args.out)
        return
    drain = not args.continuous
    if args.job == "stream-listings":
        query = streams.start_listings_stream(spark, args.data, read_table(spark, args.data, "venues"), args.out, drain)
    else:
        query = streams.start_ticketed_events_stream(spark, args.data, args.out, drain)
    if args.continuous:
        query.awaitTermination()


if __name__ == "__main__":
    main()
