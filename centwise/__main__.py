"""Command line: ``python -m centwise <job> ...``.

Jobs:

* ``ingest`` - add every upload's unseen transactions to the ledger table,
  register and restamp accounts, quarantine unusable lines;
* ``clean`` - write the typed rows of every accepted statement CSV file,
  quarantine the rest with its reasons;
* ``query`` - run one named query over a folder of input tables and write
  its result as parquet.

All locations are arguments; on a cluster they must be shared folders.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from centwise.operators.cleaning import parse_lines
from centwise.plans import queries
from centwise.plans.ingest import IngestPaths, clean_statements, ingest_statements
from centwise.session import build_session
from centwise.sources import tables
from centwise.sources.statements import read_uploaded_files
from centwise.sources.stores import read_master_csv
from centwise.sources.tables import parsed_once


def _statement_files(job: argparse.ArgumentParser, required: bool) -> None:
    job.add_argument("--statements", required=required, help="folder of statement CSV files")
    job.add_argument("--files", required=required, help="CSV with header file_path,upload_id; paths relative to --statements")
    job.add_argument(
        "--split-files", action="store_true", help="read large CSV files in parallel; only if no quoted text holds line breaks"
    )


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The statement lines that the arguments name: CSV files, or else the stored table."""
    if not args.statements:
        return tables.statement_lines(spark, args.inputs)
    files = spark.read.schema("file_path string, upload_id bigint").option("header", True).csv(args.files)
    return read_uploaded_files(spark, args.statements, files, multi_line=not args.split_files)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="centwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    ingest = jobs.add_parser("ingest", help="ingest uploads into the ledger")
    ingest.add_argument("--inputs", required=True, help="folder of uploads and, if any, statement_lines, accounts, master_record")
    ingest.add_argument("--ledger-csv", default=None, help="legacy ledger CSV to start from, instead of master_record")
    _statement_files(ingest, required=False)
    ingest.add_argument("--ledger", required=True, help="ledger table folder")
    ingest.add_argument("--registry", required=True, help="registry snapshots folder")
    ingest.add_argument("--quarantine", required=True, help="quarantine table folder")
    ingest.add_argument("--run-id", default=None, help="run id; repeat it to resume a stopped run")

    clean = jobs.add_parser("clean", help="clean statement CSV files")
    _statement_files(clean, required=True)
    clean.add_argument("--quarantine", required=True, help="quarantine table folder")
    clean.add_argument("--output", required=True, help="parquet folder for the clean rows")

    query = jobs.add_parser("query", help="run one named query")
    query.add_argument("name", help="query name, for example net_worth")
    query.add_argument("--inputs", required=True, help="folder of input tables")
    query.add_argument("--output", required=True, help="parquet folder for the result")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "ingest" and bool(args.statements) != bool(args.files):
        parser.error("--statements and --files belong together")
    spark = build_session(args.master)
    if args.job == "clean":
        rows = clean_statements(spark, parsed_once(parse_lines(_lines(spark, args))), args.quarantine)
        rows.write.mode("overwrite").parquet(args.output)
        return 0
    if args.job == "ingest":
        old = read_master_csv(spark, args.ledger_csv) if args.ledger_csv else tables.table_if_any(spark, args.inputs, "master_record")
        book = ingest_statements(
            spark,
            old,
            tables.uploads(spark, args.inputs),
            _lines(spark, args),
            tables.accounts_if_any(spark, args.inputs),
            IngestPaths(args.ledger, args.registry, args.quarantine),
            run_id=args.run_id,
        )
        print(f"ledger rows: {book.count()}")
        return 0
    run = getattr(queries, args.name, None)
    if run is None or args.name.startswith("_") or not callable(run):
        print(f"unknown query {args.name}", file=sys.stderr)
        return 2
    run(spark, args.inputs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
