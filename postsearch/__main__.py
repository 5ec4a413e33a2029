"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files postsearch.zip postsearch/__main__.py search /data/microblog \
        --out /results/search
    python -m postsearch top_mentions /data/microblog --show 10

Job names are the ``<name>_job`` functions of :mod:`postsearch.jobs`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from postsearch import jobs


def job_names() -> list[str]:
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postsearch", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="write mode for --out")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"postsearch-{args.job}").getOrCreate()
    df = getattr(jobs, f"{args.job}_job")(spark, args.base_dir)
    if args.out:
        df.write.mode(args.mode).parquet(args.out)
    if args.show:
        df.show(args.show, truncate=80)
    if not args.out and not args.show:
        df.printSchema()
    return 0


if __name__ == "__main__":
    sys.exit(main())
