"""Run one batch job: ``python -m tidemark JOB BASE_DIR OUT_DIR [--format parquet]``.

``BASE_DIR`` holds the raw tables as ``<table>.parquet``; the result is written
to ``OUT_DIR`` (overwritten).  ``python -m tidemark --list`` names the jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.catalog import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.base_dir or not args.out_dir:
        parser.error("give a job from --list, a base folder and an output folder")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    JOBS[args.job](spark, args.base_dir).write.mode("overwrite").format(args.format).save(args.out_dir)


if __name__ == "__main__":
    main()
