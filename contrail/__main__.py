"""Run one job from the command line and store its result.

    python -m contrail reports.route_elapsed_delay /data/airline --out /data/out/route_delay

The job is named as ``<module>.<function>`` under ``contrail.jobs``; its result
is written as Parquet (or shown when ``--out`` is omitted).
"""

from __future__ import annotations

import argparse
import importlib

from contrail.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m contrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under contrail.jobs, e.g. reports.delay_by_month")
    parser.add_argument("tables_dir", help="folder holding the dataset's Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--target", help="folder where a job that stores results keeps them from run to run")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"contrail.jobs.{module_name}"), function_name)
    spark = build_session(master=args.master)
    result = job(spark, args.tables_dir, **({"target": args.target} if args.target else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
