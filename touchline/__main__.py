"""Run one job from the command line: ``python -m touchline JOB FEEDS_FOLDER [--out PATH]``.

Under spark-submit the session comes from the submit configuration; ``--checkpoint-dir`` sets the
shared folder in which tables are kept from one run to the next. Without ``--out`` the result is shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from touchline.plans import loading, performance_report, pressing_report, validation, xg_report
from touchline.streaming import jobs as streaming_jobs

MODULES = [loading, validation, pressing_report, xg_report, performance_report, streaming_jobs]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m touchline", description=__doc__)
    parser.add_argument("job", help="job name, e.g. ingest_feeds, qa_summary, team_ppda, xg_model_report")
    parser.add_argument("feeds", help="folder holding the five feed tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--checkpoint-dir", help="shared folder for tables and checkpoints")
    parser.add_argument("--xg-key", help="the JSON files' name for a shot's xG (for ingest_json_files)")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"touchline {args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    options = {"xg_key": args.xg_key} if args.xg_key else {}
    result = find_job(args.job)(spark, args.feeds, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
