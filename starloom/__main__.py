"""Command line: run one named query over a data folder.

    python -m starloom QUERY FOLDER [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet.  ``python -m starloom --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starloom import queries
from starloom.session import build_session


def available() -> dict:
    """Public ``(spark, folder)`` functions of :mod:`starloom.queries`."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not callable(fn) or inspect.isclass(fn):
            continue
        if getattr(fn, "__module__", "") != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"] and len(params) == 2:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.query:
        print("\n".join(sorted(table)))
        return 0
    if args.query not in table or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder")
    spark = build_session(args.master)
    result = table[args.query](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
