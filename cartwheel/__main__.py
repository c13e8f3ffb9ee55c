"""Run one job from the command line: ``python -m cartwheel <module.job> <data_dir> [options]``.

``<module.job>`` names a function of ``cartwheel.plans``, e.g.
``transform.build_user_features_mart`` or ``training.train_als_recommender``.  The job
runs on the session the environment provides (``spark-submit`` or a local default),
then shows the first rows or writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    """The plan function ``cartwheel.plans.<module>.<function>`` for ``'<module>.<function>'``."""
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"expected <module>.<job>, got {name!r}")
    module = importlib.import_module(f"cartwheel.plans.{module_name}")
    job = getattr(module, function_name, None)
    if not callable(job):
        raise SystemExit(f"no job {function_name!r} in cartwheel.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartwheel", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job> in cartwheel.plans, e.g. transform.build_fact_events")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the whole result as Parquet to this new folder instead")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cartwheel {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
