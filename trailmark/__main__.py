"""Run one job from the command line.

    python -m trailmark <job> <folder of staged tables> [--show N] [--out PATH] [--master URL]

Metric jobs take the root of a stored catalog as well, and then read its attributed table.
Prints the first N rows, or writes the full result as Parquet to PATH.
``python -m trailmark --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trailmark import jobs
from trailmark.session import build_session


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn):
        return False
    params = inspect.signature(fn).parameters.values()
    required = [p.name for p in params if p.default is inspect.Parameter.empty]
    return required == ["spark", "folder"]


def available_jobs() -> dict[str, object]:
    return {name: fn for name, fn in vars(jobs).items() if not name.startswith("_") and _is_job(fn)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trailmark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    df = registry[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
