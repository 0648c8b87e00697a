"""The account registry: owners, registration of new accounts, restamping.

Registry rows are addressed by name (and type where the rule says so),
never by position. Names compare exactly: case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.schemas import ACCOUNTS_COLUMNS


def account_owners(uploads: DataFrame, accounts: DataFrame) -> DataFrame:
    """account_name -> owner_id: smallest uploader, else smallest registered owner."""
    uploaded = (
        uploads.filter(F.col("account_name").isNotNull())
        .groupBy("account_name")
        .agg(F.min("owner_id").alias("_uploader"))
    )
    registered = accounts.groupBy("account_name").agg(F.min("owner_id").alias("_registered"))
    return uploaded.join(registered, "account_name", "full").select(
        "account_name", F.coalesce("_uploader", "_registered").alias("owner_id")
    )


def counted_uploads(uploads: DataFrame, rejected: DataFrame) -> DataFrame:
    """Uploads whose file passes validation (``rejected``: upload_id of the others)."""
    return uploads.join(rejected, "upload_id", "left_anti")


def account_register(accounts: DataFrame, uploads: DataFrame, rejected: DataFrame) -> DataFrame:
    """The registry plus one row per accepted upload's account name it lacks.

    A new row takes type, owner and upload time from the name's first
    accepted upload in batch order; ``added`` marks it.
    """
    counted = counted_uploads(uploads, rejected).filter(F.col("account_name").isNotNull())
    first = counted.groupBy("account_name").agg(
        F.min_by(
            F.struct("account_type", "owner_id", "uploaded_at"),
            F.struct("uploaded_at", "upload_id"),
        ).alias("_first")
    )
    new = first.join(accounts.select("account_name"), "account_name", "left_anti").select(
        "account_name",
        F.col("_first.account_type").alias("account_type"),
        F.col("_first.uploaded_at").cast("timestamp_ntz").alias("last_updated"),
        F.col("_first.owner_id").alias("owner_id"),
        F.lit(True).alias("added"),
    )
    return accounts.select(*ACCOUNTS_COLUMNS, F.lit(False).alias("added")).unionByName(new)


def account_touch(registry: DataFrame, uploads: DataFrame, rejected: DataFrame) -> DataFrame:
    """Restamp registry rows with the latest accepted upload of the same name and type."""
    latest = (
        counted_uploads(uploads, rejected)
        .groupBy("account_name", "account_type")
        .agg(F.max("uploaded_at").cast("timestamp_ntz").alias("_latest"))
    )
    extra = [c for c in registry.columns if c not in ACCOUNTS_COLUMNS]
    return registry.join(latest, ["account_name", "account_type"], "left").select(
        "account_name",
        "account_type",
        F.coalesce("_latest", "last_updated").alias("last_updated"),
        "owner_id",
        *extra,
    )


def registry_after_ingest(accounts: DataFrame, uploads: DataFrame, rejected: DataFrame) -> DataFrame:
    """Registry after ingesting every upload: new accounts added, all restamped."""
    registered = account_register(accounts, uploads, rejected)
    return account_touch(registered, uploads, rejected).select(*ACCOUNTS_COLUMNS)


def account_lookup(uploads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each upload's account against the registry."""
    names = accounts.groupBy("account_name").agg(F.count(F.lit(1)).alias("n_matches"))
    typed = accounts.select("account_name", "account_type").distinct().withColumn("_typed", F.lit(True))
    chosen = uploads.filter(F.col("account_name").isNotNull()).select(
        "upload_id", "account_name", "account_type"
    )
    return (
        chosen.join(names, "account_name", "left")
        .join(typed, ["account_name", "account_type"], "left")
        .select(
            "upload_id",
            "account_name",
            "account_type",
            F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
            (F.coalesce("n_matches", F.lit(0)) > 0).alias("known"),
            F.coalesce("_typed", F.lit(False)).alias("type_matches"),
        )
    )


def canonical_types(accounts: DataFrame, *others: DataFrame) -> DataFrame:
    """Every spelling of an account type in these tables, its kind and its number of registry rows.

    Spellings that differ in case, punctuation or white space are of one kind; types
    without a letter or digit have none.
    """
    spellings = accounts.select("account_type", F.lit(1).alias("_n"))
    for table in others:
        spellings = spellings.union(table.select("account_type", F.lit(0)))
    words = F.trim(F.regexp_replace(F.lower("account_type"), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    kind = F.when(words == "saving", "savings").when(words != "", words)
    counted = spellings.where("account_type is not null").groupBy("account_type").agg(F.sum("_n").alias("n_registrations"))
    return counted.select("account_type", kind.alias("kind"), "n_registrations")
