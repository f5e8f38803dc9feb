"""Run a ready-made job from the command line.

    python -m rivulet list
    python -m rivulet run number_records --tables /data/feeds --out /data/reports/offsets [--format parquet]

``--tables`` is the folder holding the feed tables (``<name>.parquet``).  The job's
result is written to ``--out``; jobs that keep working tables or archives put them
under ``spark.checkpoint.dir``, which must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rivulet.plans import archives, bodies, generator, offset_log, preview, records, views

MODULES = (views, bodies, offset_log, records, archives, generator, preview)


def jobs() -> dict[str, object]:
    """Every public ``(spark, base_dir)`` function of the ``plans`` modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, orc, csv)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m rivulet list'")

    from rivulet.session import build_session
    from rivulet.sinks.archive import write_archive

    spark = build_session(f"rivulet-{args.job}")
    write_archive(available[args.job](spark, args.tables), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
