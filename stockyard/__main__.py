"""Command line: run the staged load, or one job, over a landing folder.

    python -m stockyard run-all LANDING [--database bronze] [--master local[*]]
    python -m stockyard job NAME LANDING [--rows 20]
"""

from __future__ import annotations

import argparse
import inspect

from stockyard.plans import fundamentals, gold, history, quality, stages, statements, streams, universe
from stockyard.session import build_session

JOB_MODULES = (universe, history, fundamentals, statements, gold, quality, streams, stages)


def find_job(name: str):
    """The job function called ``name`` in the plans modules (a function of spark and a folder)."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and inspect.isfunction(job):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "base_dir"]:
                return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stockyard")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    run_all = sub.add_parser("run-all", help="run every stage and print table row counts")
    run_all.add_argument("landing")
    run_all.add_argument("--database", default="bronze")
    job = sub.add_parser("job", help="run one job and print its first rows")
    job.add_argument("name")
    job.add_argument("landing")
    job.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "run-all":
        stages.run_all_stages(spark, args.landing, args.database).show(truncate=False)
    else:
        result = find_job(args.name)(spark, args.landing)
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
