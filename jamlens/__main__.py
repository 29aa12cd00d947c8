"""Command line: run a jamlens job, or the original three-report command.

    python -m jamlens jobs
    python -m jamlens run JOB BASE_DIR [--out PATH] [--show N]
    python -m jamlens reports JAMS LIKES FOLLOWERS OUT_DIR [--n 5]

``run`` calls any job taking ``(spark, base_dir)`` and either shows rows or
writes the result as Parquet. ``reports`` reads delivered text files and
writes ``topJams.csv``, ``topArtists.csv`` and ``topSimUsers.csv``. Spark
settings (master, ``spark.checkpoint.dir`` and so on) come from
``spark-submit`` or ``--master`` / ``--conf KEY=VALUE``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from jamlens.plans import activity, approximate, catalog, cleaning, discovery, like_log, models, original, returning, similarity, social, store
from jamlens.session import build_session

JOB_MODULES = (original, cleaning, catalog, activity, social, similarity, approximate, models, like_log, store, discovery, returning)


def available_jobs() -> dict:
    """Public functions of the job modules whose first parameters are (spark, base_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jamlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("--out", help="write the result here as Parquet (must not exist yet)")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    reports = sub.add_parser("reports", help="the three ranking reports from text files")
    for name in ("jams", "likes", "followers", "out_dir"):
        reports.add_argument(name)
    reports.add_argument("--n", type=int, default=5)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "jobs":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.command == "run" and args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m jamlens jobs'", file=sys.stderr)
        return 2
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf)
    if args.command == "reports":
        original.reports_from_text(spark, args.jams, args.likes, args.followers, args.out_dir, args.n).show()
        return 0
    result = jobs[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
