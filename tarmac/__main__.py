"""Command line for the batch jobs: ``python -m tarmac <job> [options]``.

Each job runs once and exits non-zero on failure, so any scheduler can call
it; the session comes from ``spark-submit`` or the environment.

  daily-refresh  --source PATH [--target public] [--as-of ISO] [--tz UTC] [--report-only]
  catalog-sync   --data-dir DIR [--target catalog]
  dump-load      --data-dir DIR | --dump PATH...  [--target restored]
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from tarmac.session import build_session


def _instant(text: str | None) -> datetime | None:
    if text is None:
        return None
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac")
    jobs = parser.add_subparsers(dest="job", required=True)

    refresh = jobs.add_parser("daily-refresh", help="stage flights, rebuild the mart, run the checks")
    refresh.add_argument("--source", required=True, help="location of the flights Parquet data")
    refresh.add_argument("--target", default="public", help="base schema; layers go to <target>_staging and _marts")
    refresh.add_argument("--as-of", default=None, help="build instant (ISO 8601); default: now")
    refresh.add_argument("--tz", default="UTC", help="zone of flight dates and hours")
    refresh.add_argument("--report-only", action="store_true", help="write failing checks to the report without failing the run")

    sync = jobs.add_parser("catalog-sync", help="merge a fresh snapshot and build artifacts into the catalog")
    sync.add_argument("--data-dir", required=True, help="folder with the system-table exports and artifacts")
    sync.add_argument("--target", default="catalog")

    load = jobs.add_parser("dump-load", help="restore the COPY blocks of dump files")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder with the numbered dump lines")
    source.add_argument("--dump", nargs="+", help="dump files or folders of them, plain or gzipped")
    load.add_argument("--target", default="restored")

    args = parser.parse_args(argv)
    spark = build_session(f"tarmac-{args.job}")

    if args.job == "daily-refresh":
        from tarmac.operators.quality import enforce
        from tarmac.plans.refresh import daily_refresh
        from tarmac.sinks.publish import layer_schema

        daily_refresh(spark, args.source, args.target, _instant(args.as_of) or datetime.now(timezone.utc), args.tz)
        if not args.report_only:
            enforce(spark.table(f"{layer_schema(args.target, 'marts')}.check_report"))
    elif args.job == "catalog-sync":
        from tarmac.plans.catalog import run_catalog_sync

        run_catalog_sync(spark, args.data_dir, args.target)
    elif args.job == "dump-load":
        from tarmac.plans.dumps import dump_load, load_dump_files
        from tarmac.sources.tables import read_table

        if args.dump:
            load_dump_files(spark, args.dump, args.target)
        else:
            dump_load(read_table(spark, args.data_dir, "dump_lines"), args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
