"""Run one job from the command line.

    python -m shelfspark <job> <root> [--year Y] [--max-pages N] [--warehouse PATH]
        [--out-root PATH] [--out PATH] [--show N]

``root`` is the folder holding the tables (``<root>/<table>.parquet``).  The
result is written as Parquet to ``--out`` (overwriting it) or printed.
``--warehouse`` names the folder of a warehouse to load into, made if it is new;
``--out-root`` the folder where a job keeps the tables it processed.
``python -m shelfspark --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfspark.plans import checks, feed, history, insights, landing, loads, marts, requests, yearly

MODULES = (feed, history, requests, landing, loads, marts, checks, insights, yearly)


def jobs() -> dict:
    """Every public ``(spark, root, ...)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and inspect.signature(fn).return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfspark", description="Run one catalog job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--year", type=int)
    parser.add_argument("--max-pages", type=int)
    parser.add_argument("--warehouse")
    parser.add_argument("--out-root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    from shelfspark.session import build_session

    spark = build_session(args.master)
    fn = available[args.job]
    given = {name: getattr(args, name) for name in ("year", "max_pages", "warehouse", "out_root")}
    kwargs = {name: value for name, value in given.items() if value is not None}
    if unknown := kwargs.keys() - inspect.signature(fn).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    df = fn(spark, args.root, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
