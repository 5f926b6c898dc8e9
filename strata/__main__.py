"""Run a job from the command line.

    python -m strata list
    python -m strata run team_performance /data/raw [--out /data/out/standings] [--show 20]
    python -m strata audit /data/lake

A job is any ``run_<name>(spark, root)`` function of the plan modules. Its result is
written as Parquet to ``--out`` (a new folder), or shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = (
    "strata.plans.tournament.jobs",
    "strata.plans.tournament.progress",
    "strata.plans.tournament.groups",
    "strata.plans.tournament.history",
    "strata.plans.sales.jobs",
    "strata.plans.sales.sheet",
    "strata.plans.sales.release",
    "strata.plans.sales.prices",
    "strata.plans.sales.drift",
    "strata.plans.loads",
)


def jobs() -> dict:
    """Every ``run_<name>`` job of the plan modules, by name."""
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    audit = sub.add_parser("audit", help="rows in the current version of every table of a lake")
    audit.add_argument("lake_root")
    args = parser.parse_args(argv)

    if args.command == "audit":
        from strata.session import build_session
        from strata.sources.lake import Lake

        spark = build_session(app="strata-audit")
        Lake(spark, args.lake_root).audit().orderBy("layer", "table_name").show(2**31 - 2, truncate=False)
        return 0

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m strata list'", file=sys.stderr)
        return 2

    from strata.session import build_session

    spark = build_session(app=f"strata-{args.job}")
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
