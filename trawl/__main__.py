"""Command line: run one job over a folder of tables and write its result.

    python -m trawl capture.packet_intervals /data/tables /data/out/intervals --format parquet
    python -m trawl --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import trawl.plans


def jobs() -> dict[str, object]:
    """Every job of ``trawl.plans``: public functions taking ``(spark, base)`` and otherwise only
    parameters with defaults."""
    found = {}
    for info in pkgutil.iter_modules(trawl.plans.__path__):
        module = importlib.import_module(f"trawl.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base"] and rest_defaulted:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trawl", description="Run a trawl job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="module.function, for example capture.packet_intervals")
    parser.add_argument("base", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(name)
        return
    if not (args.base and args.output):
        parser.error("job, base and output are required")
    from trawl.session import build_session
    spark = build_session(app_name=f"trawl-{args.job}")
    result = registry[args.job](spark, args.base)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
