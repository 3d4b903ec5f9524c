"""Run one job over a folder of tables from the command line.

    python -m ballotline plans.reports:votes_per_candidate /data/voting --show 20
    python -m ballotline plans.quality:message_quarantine /data/voting --out /data/out/quarantine

The job is named as `module:function` below the package; it is called with the session
and the folder, and its result is shown or written as Parquet to a new path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ballotline.settings import with_settings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ballotline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function below ballotline, e.g. plans.reports:votes_per_candidate")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--cluster-settings", action="store_true", help="apply ballotline.settings.SCALE_SETTINGS")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"ballotline.{module_name}"), function_name)
    builder = SparkSession.builder.appName(f"ballotline {args.job}").config("spark.ui.enabled", "false")
    spark = (with_settings(builder) if args.cluster_settings else builder).getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
