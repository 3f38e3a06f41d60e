"""Command-line entry to the lake's jobs: ``python -m registry_lake.plans.cli <job> ...``.

Jobs that gate later steps exit with status 1 when their check fails, after
their report is written: ``verify`` when a legacy folder lacks a record or a
copied PDF, ``validate --strict`` when any metadata file is invalid.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from registry_lake.plans import bucket, jobs, migration, reports
from registry_lake.session import configure
from registry_lake.sources.lake import Lake


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="registry_lake")
    sub = parser.add_subparsers(dest="job", required=True)

    migrate = sub.add_parser("migrate", help="ingest legacy metadata and copy legacy PDFs")
    migrate.add_argument("--lake", help="folder of the lake's tables; without it, the store is read")
    migrate.add_argument("--store", help="store root holding the legacy objects")
    migrate.add_argument("--output-dir", help="where the curated table is written (default: under curated/ "
                         "in the store when it is read whole, else the run folder)")
    migrate.add_argument("--dry-run", action="store_true", help="write the table only")
    migrate.add_argument("--skip-pdfs", action="store_true", help="copy no PDFs")
    migrate.add_argument("--limit", type=int, help="first N folders in listing order")
    migrate.add_argument("--keep-existing", metavar="INDEX_DIR",
                         help="upsert into this curated table instead of replacing it")

    verify = sub.add_parser("verify", help="check the migration, then delete legacy folders")
    verify.add_argument("--lake", help="folder of the lake's tables; without it, the store is read")
    verify.add_argument("--store", help="store root; needed to delete")
    verify.add_argument("--delete", action="store_true", help="delete when both checks pass")

    validate = sub.add_parser("validate", help="check every legacy metadata file")
    validate.add_argument("--lake", required=True)
    validate.add_argument("--output-dir", required=True, help="where the report is written")
    validate.add_argument("--strict", action="store_true", help="fail when any file is invalid")

    upsert = sub.add_parser("upsert", help="apply the save feed to the curated table")
    upsert.add_argument("--lake", required=True)
    upsert.add_argument("--output-dir", help="where the new table is written")

    stream = sub.add_parser("stream", help="fold the save feed into the table as a stream")
    stream.add_argument("--lake", required=True)
    stream.add_argument("--run-dir", required=True,
                        help="checkpoint and table log; reuse it to resume where a run stopped")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job in ("migrate", "verify") and not (args.lake or args.store):
        parser.error(f"{args.job} needs --lake or --store")
    spark = configure(SparkSession.builder.appName(f"registry-lake-{args.job}").getOrCreate())
    if args.job == "migrate":
        if args.lake:
            lake = Lake(spark, args.lake)
            inventory, metadata_files = lake.inventory, lake.metadata_files
        else:
            inventory, metadata_files = migration.store_tables(spark, args.store)
            if not (args.output_dir or args.dry_run or args.limit):
                args.output_dir = bucket.new_table_dir(spark, args.store)
        result = migration.migrate_layout(
            spark, inventory, metadata_files, args.store, args.output_dir,
            replace=args.keep_existing is None, dry_run=args.dry_run, skip_pdfs=args.skip_pdfs,
            limit=args.limit, index_dir=args.keep_existing)
        result.preview.show(truncate=False)
        result.summary.show(truncate=False)
        print(f"curated table: {result.table_dir}")
        return 0
    if args.job == "verify" and not args.lake:
        cleanup = bucket.cleanup_bucket(spark, args.store, dry_run=not args.delete)
        cleanup.verification.report.show(truncate=False)
        if not cleanup.verification.passed:
            cleanup.missing.show(truncate=False)
        return 0 if cleanup.verification.passed else 1
    if args.job == "verify":
        lake = Lake(spark, args.lake)
        result = migration.verify_and_cleanup(spark, lake.inventory, lake.index, args.store,
                                              dry_run=not args.delete)
        result.report.show(truncate=False)
        if not result.passed:
            reports.sample_missing(spark, args.lake).show(truncate=False)
        return 0 if result.passed else 1
    if args.job == "validate":
        try:
            reports.validate_records(spark, args.lake, strict=args.strict,
                                     output_dir=args.output_dir)
        except reports.InvalidRecords as err:
            print(err, file=sys.stderr)
            return 1
        return 0
    if args.job == "stream":
        jobs.streaming_upsert_records(spark, args.lake, args.run_dir).show(5, truncate=False)
        return 0
    jobs.upsert_records(spark, args.lake, args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
