"""Read the input tables of one data folder.

Every table is a parquet dataset named ``<folder>/<table>.parquet``.
Readers are lazy: nothing is scanned until a plan runs, and Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.session import stored


def parsed_once(df: DataFrame) -> DataFrame:
    """``df`` as written to the shared folder, so every branch of a plan reads its columns from there.

    For results that are costly per row, such as parsed statement lines.
    """
    return stored(df, "parsed")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_if_any(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The parquet table ``name`` of ``tables_dir``, or None where there is none."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw statement lines: upload_id, line_no and four text fields."""
    return read_table(spark, tables_dir, "statement_lines")


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per uploaded file, with a zone-less upload time."""
    df = read_table(spark, tables_dir, "uploads")
    return df.withColumn("uploaded_at", F.col("uploaded_at").cast("timestamp_ntz"))


def _registry(df: DataFrame) -> DataFrame:
    return df.withColumn("last_updated", F.col("last_updated").cast("timestamp_ntz"))


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account registry as stored."""
    return _registry(read_table(spark, tables_dir, "accounts"))


def accounts_if_any(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """The account registry, or None before the first account."""
    df = table_if_any(spark, tables_dir, "accounts")
    return None if df is None else _registry(df)


def master_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy ledger export, in stored column order."""
    return read_table(spark, tables_dir, "master_record")


def txn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual category labels of statement lines."""
    df = read_table(spark, tables_dir, "txn_labels")
    return df.withColumn("labelled_at", F.col("labelled_at").cast("timestamp_ntz"))


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed list of spending categories and their kind."""
    return read_table(spark, tables_dir, "categories")
