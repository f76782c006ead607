"""Run one job from the command line and store its result as Parquet.

    python -m quarry <module>.<job> <data_dir> <out_dir> [--master local[8]] [--partitions N]

``<module>.<job>`` names a function in ``quarry.plans``, for example
``restaurants.income_vs_restaurants`` or ``listings.listings_job``.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function inside quarry.plans")
    parser.add_argument("data_dir", help="folder holding the input Parquet tables")
    parser.add_argument("out_dir", help="folder for the result (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"quarry.plans.{module_name}"), func_name)
    spark = build_session(f"quarry-{func_name}", master=args.master, shuffle_partitions=args.partitions)
    job(spark, args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
