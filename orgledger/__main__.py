"""Run one job from the command line.

    python -m orgledger <job> <data_dir> [--out PATH] [--master URL] [--checkpoint-dir PATH]

``<job>`` is a function of ``orgledger.plans.jobs`` (``profile_extract``, ``incremental_ingest``,
...).  The result is written as Parquet to ``--out`` when given, else its row count and first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from orgledger.plans import jobs
from orgledger.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
        and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="orgledger", description="Run one orgledger job over a data-set folder.")
    ap.add_argument("job", choices=job_names())
    ap.add_argument("data_dir")
    ap.add_argument("--out", help="write the result here as Parquet (must not exist)")
    ap.add_argument("--master", help="Spark master URL (default: from the environment)")
    ap.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    args = ap.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        print(df.count(), "rows")
        df.show(20, truncate=60)


if __name__ == "__main__":
    main()
