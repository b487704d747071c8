"""Command-line runner: ``python -m eventide run JOB --base FOLDER --out FOLDER``.

``JOB`` is the name of any ``job(spark, base)`` function in ``eventide.plans``
or ``eventide.streaming.jobs``; ``python -m eventide list`` prints them. The
result is written as Parquet to ``--out`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from eventide.session import build_session

_MODULES = [f"eventide.plans.{m.name}" for m in pkgutil.iter_modules(importlib.import_module("eventide.plans").__path__)]
_MODULES.append("eventide.streaming.jobs")


def jobs() -> dict[str, object]:
    """Every public ``(spark, base)`` job function, by name."""
    found = {}
    for name in _MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the available jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding the logs as <name>.parquet")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try: python -m eventide list", file=sys.stderr)
        return 2
    spark = build_session(args.master) if args.master else build_session()
    available[args.job](spark, args.base).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
