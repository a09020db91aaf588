"""Command-line runner: ``python -m urbanflow JOB TABLE_FOLDER [--out PATH] [--show N]``.

Runs one job over a folder of tables and writes its result as Parquet to
``--out`` or prints the first rows.  ``python -m urbanflow --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import (dashboard, devices, formats, incidents, journeys, layout, live, loading,
                    messages, rollups, sketches, ticks)
from .session import build_session

MODULES = [dashboard, devices, formats, incidents, journeys, layout, live, loading, messages,
           rollups, sketches, ticks]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, root)."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m urbanflow")
    ap.add_argument("job", nargs="?")
    ap.add_argument("root", nargs="?")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master")
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    spark = build_session(args.master)
    df = table[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
