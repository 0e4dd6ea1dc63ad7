"""Command line: run one job over a folder of raw tables.

    python -m ledgerforge <job> <folder> [--out PATH] [--show N]

``job`` is the name of a function of ``(spark, folder)`` in one of the
``ledgerforge.plans`` modules (``python -m ledgerforge --list`` prints
them). The result is written as Parquet to ``--out``, or its first rows
are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["accounts", "analysis", "catalog", "convert", "dimensions", "exports", "folders", "journal", "publish",
                "quality", "statements"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"ledgerforge.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not fname.startswith("_"):
                found[fname] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerforge", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    from ledgerforge.session import build_session
    spark = build_session()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
