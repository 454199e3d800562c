"""Run one job from the command line.

    python -m blotter --list
    python -m blotter neighborhood_safety /data/extracts --show 30
    python -m blotter ratio_grid /data/extracts --write /data/out/ratio_grid
    spark-submit --py-files blotter.zip blotter/__main__.py full_refresh /data/extracts

The job reads the four extracts from the folder (publishing jobs read the
month's new download there, ``crime_2010_next`` and so on) and either shows its first
rows or writes its result as Parquet.  Tables that a job publishes go under
``--output`` (default: ``<spark.checkpoint.dir>/blotter``).
"""

from __future__ import annotations

import argparse
import sys

from blotter.plans import find_job, job_names
from blotter.plans.checks import GATED, run_gated
from blotter.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in job_names():
            doc = (find_job(name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    parser.add_argument("job", choices=job_names(), help="job to run; --list shows them all")
    parser.add_argument("folder", help="folder holding crime_2010, crime_2020, arrest_2010, arrest_2020")
    parser.add_argument("--output", help="root folder for published tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", help="write the result as Parquet to this new folder instead")
    args = parser.parse_args(argv)

    spark = build_session(f"blotter-{args.job}")
    if args.output:
        spark.conf.set("blotter.output.dir", args.output)
    if args.job in GATED:
        result = run_gated(spark, args.folder, args.job)
    else:
        result = find_job(args.job)(spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
