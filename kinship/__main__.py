"""Command line: ``python -m kinship <job> <tables_dir> [--out DIR] [--show N] [--state DIR]``.

Runs one job over a folder of Parquet tables on a local session (or the
cluster named by ``--master``) and writes its result as Parquet, or prints
the first rows.
"""

from __future__ import annotations

import argparse

from kinship.jobs.catalog import JOBS
from kinship.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="kinship")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("tables_dir")
    p.add_argument("--out", help="write the result as Parquet here")
    p.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--shuffle-partitions", type=int, help="default: the cluster's setting")
    p.add_argument("--state", help="folder where runs leave links, master and stream state for the next run")
    args = p.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    df = JOBS[args.job](spark, args.tables_dir, **({"state_dir": args.state} if args.state else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
