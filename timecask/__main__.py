"""Run one job: python -m timecask <module>.<job> <table folder> <output folder> [--format parquet].

The job is looked up as timecask.plans.<module>.<job>, run over the folder of tables, and its
result written to the output folder. Example:

    python -m timecask training.historical_training_set /data/featurestore /data/out/training_set
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m timecask", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job> under timecask.plans, e.g. offline.latest_per_key")
    parser.add_argument("tables", help="folder holding one Parquet table per name")
    parser.add_argument("out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"timecask.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"timecask {args.job}").getOrCreate()
    job(spark, args.tables).write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
