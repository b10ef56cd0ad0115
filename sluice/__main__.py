"""Run one job from the command line.

    python -m sluice plans.retail.top_selling_items /data/raw
    python -m sluice streaming.jobs.trending_songs_live /data/raw --output /data/out/board

The job is named by its module path below ``sluice`` and its function, which
takes ``(spark, data_dir)``.  Without ``--output`` the first rows are shown;
with it, the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from sluice.session import build_session


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a job as <module>.<function>, got {job!r}")
    module = importlib.import_module(f"sluice.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job as <module>.<function>, e.g. plans.retail.top_selling_items")
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    spark = build_session(f"sluice {args.job}", master=args.master)
    result = resolve(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
