"""Run one loglake job from the command line (for spark-submit or a scheduler's task).

    spark-submit --py-files loglake.zip loglake/__main__.py etl <lake-root>
    python -m loglake drain   <lake-root>
    python -m loglake ingest  <lake-root> <output> <checkpoint>
    python -m loglake backfill <lake-root> <output>
    python -m loglake report  <report-name> <tables-dir> <output>

Each call runs the job once and exits; a scheduler decides when.  A drain
whose archive step fails exits with status 1 after printing the per-file
report, so the retry can be scheduled.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loglake import jobs
from loglake.plans import batch
from loglake.schema import Zones
from loglake.streaming import ingest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loglake")
    sub = parser.add_subparsers(dest="job", required=True)
    etl = sub.add_parser("etl", help="clean raw/logs/*.csv into the processed zone")
    etl.add_argument("root")
    etl.add_argument("--quarantine", default=None, help="folder for lines without a user")
    drain = sub.add_parser("drain", help="process the pending files once, then archive them")
    drain.add_argument("root")
    stream = sub.add_parser("ingest", help="append the files not taken before to an output of its own")
    stream.add_argument("root")
    stream.add_argument("output")
    stream.add_argument("checkpoint")
    back = sub.add_parser("backfill", help="rebuild the clean table from archive/logs/")
    back.add_argument("root")
    back.add_argument("output")
    report = sub.add_parser("report", help="write one named report over the lake's tables as Parquet")
    report.add_argument("name")
    report.add_argument("tables_dir")
    report.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loglake-{args.job}").getOrCreate()
    if args.job == "etl":
        result = batch.run_batch_etl(spark, Zones(args.root), quarantine_path=args.quarantine)
        for row in result.preview:
            print(row)
    elif args.job == "drain":
        try:
            run = batch.drain(spark, Zones(args.root))
        except batch.ArchiveIncomplete as failure:
            failure.report.where("status != 'moved'").show(truncate=False)
            return 1
        print("nothing pending" if run.idle else f"{run.pending} file(s) processed and archived")
    elif args.job == "ingest":
        run = ingest.ingest_new(spark, Zones(args.root), args.output, args.checkpoint)
        print(f"{run.files} file(s), {run.rows} row(s), {run.errors} error(s) appended")
    elif args.job == "backfill":
        batch.backfill(spark, Zones(args.root), args.output)
    elif args.job == "report":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report: {args.name}")
        job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
