"""Run one job by name: ``python -m stridekit JOB ROOT [--show N] [--out FOLDER]``.

ROOT is the folder holding the feeds as ``<table>.parquet``. The job's result
is printed (``--show``) or written as Parquet into a new folder under ``--out``.
"""

from __future__ import annotations

import argparse

from stridekit.plans import catalog
from stridekit.session import build_session, run_folder


def main(argv: list[str] | None = None) -> None:
    jobs = catalog()
    parser = argparse.ArgumentParser(prog="stridekit")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"stridekit-{args.job}", master=args.master)
    df = jobs[args.job](spark, args.root)
    if args.out:
        path = f"{run_folder(spark, args.job, args.out)}/result"
        df.write.mode("errorifexists").parquet(path)
        print(path)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
