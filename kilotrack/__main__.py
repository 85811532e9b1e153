"""Run one job over a folder of tables and write its result as Parquet.

    python -m kilotrack reports.weekly_report /data/tables /data/out/weekly_report

The job is named ``<module>.<function>`` within ``kilotrack.plans`` (or
``streaming.jobs.<function>`` for the streaming jobs). Settings such as the
master, ``spark.checkpoint.dir`` and partition counts come from spark-submit
or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import importlib

from kilotrack.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module or not func:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    package = "kilotrack" if module.startswith("streaming.") else "kilotrack.plans"
    try:
        return getattr(importlib.import_module(f"{package}.{module}"), func)
    except (ImportError, AttributeError) as exc:
        raise SystemExit(f"no job {name!r}: {exc}") from exc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kilotrack", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="e.g. reports.weekly_report, sync.snapshot_after_sync")
    parser.add_argument("tables_dir", help="folder holding the service's tables")
    parser.add_argument("output", help="folder for the result (must not exist)")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(**conf)
    resolve(args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
