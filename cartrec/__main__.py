"""Run one job from the command line::

    python -m cartrec daily_cart_facts /data/shop day=20251115
    spark-submit --py-files cartrec.zip cartrec/__main__.py daily_cart_facts /data/shop day=20251115 --out /data/out/facts

The first argument names a job (a ``*_job`` function of ``cartrec.plans`` or
``cartrec.streaming.jobs``, without the suffix), the second is the folder
holding the shop tables, and ``key=value`` pairs set the job's parameters
(numbers are read as numbers).  With ``--out`` the result is written as
Parquet to a new folder; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from cartrec.plans import cart_jobs, cart_reports, catalogue_jobs, document_jobs, rating_jobs, reach_jobs, recommendation_jobs, shopping_jobs
from cartrec.streaming import jobs as streaming_jobs

JOB_MODULES = [
    cart_jobs, cart_reports, catalogue_jobs, rating_jobs, reach_jobs, recommendation_jobs, document_jobs, shopping_jobs, streaming_jobs,
]


def available_jobs() -> dict[str, Callable]:
    """Every job by name: ``daily_cart_facts`` for ``daily_cart_facts_job``."""
    found = {}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def parse_value(text: str):
    """``7`` as int, ``0.5`` as float, anything else as text."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse_params(pairs: list[str]) -> dict[str, object]:
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep or not key:
            raise ValueError(f"expected key=value, got {pair!r}")
        params[key] = parse_value(value)
    return params


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="cartrec", description="Run one cartrec job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("params", nargs="*", help="key=value job parameters")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cartrec-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir, **parse_params(args.params))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
