"""Run one job from the command line.

    python -m crumbline plans.layers:full_refresh /data/bakery/raw
    python -m crumbline plans.reporting:franchise_revenue /data/bakery/raw --out /data/out/fr

The job is ``<module>:<function>`` under ``crumbline``; it receives the session and the
source folder. The result is shown (first rows) or, with ``--out``, written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from crumbline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crumbline")
    parser.add_argument("job", help="module:function under crumbline, e.g. plans.layers:full_refresh")
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each source")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    module_name, function_name = args.job.split(":")
    job = getattr(importlib.import_module(f"crumbline.{module_name}"), function_name)
    spark = build_session(f"crumbline {function_name}", master=args.master)
    result = job(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
