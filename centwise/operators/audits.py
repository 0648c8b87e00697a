"""Audits of uploads and of the ledger: reports, copies, gaps and breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.operators.cleaning import breaks_file, incomplete, parse_lines
from centwise.operators.ordering import running_max_before
from centwise.schemas import STATEMENT_FIELDS, TXN_KEY

# Consecutive entry_seq values per bucket when walking an account's rows.
ENTRY_BLOCK = 4096


def line_stats(lines: DataFrame) -> DataFrame:
    """Per upload: lines read, lines dropped as incomplete, lines breaking the file."""
    parsed = parse_lines(lines)
    return parsed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(incomplete()).alias("n_dropped"),
        F.count_if(~incomplete() & breaks_file()).alias("_n_breaking"),
    )


def upload_status(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload: abandoned, rejected or ingested, with its line counts."""
    stats = line_stats(lines)
    return uploads.select("upload_id", "account_name", "uploaded_at").join(stats, "upload_id", "left").select(
        "upload_id",
        "account_name",
        "uploaded_at",
        F.when(F.col("account_name").isNull(), F.lit("abandoned"))
        .when(F.coalesce("_n_breaking", F.lit(0)) > 0, F.lit("rejected"))
        .otherwise(F.lit("ingested"))
        .alias("status"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )


def upload_report(uploads: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per upload: lines read, dropped, cleaned and newly added, and its status."""
    added = (
        ledger.filter(F.col("upload_id").isNotNull())
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("_added"))
    )
    ingested = F.col("status") == "ingested"
    return upload_status(uploads, lines).join(added, "upload_id", "left").select(
        "upload_id",
        "status",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_dropped").cast("bigint").alias("n_dropped"),
        F.when(ingested, F.col("n_lines") - F.col("n_dropped")).otherwise(F.lit(0)).cast("bigint").alias("n_clean"),
        F.when(ingested, F.coalesce("_added", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_added"),
    )


def _line_hash(seed_fn) -> F.Column:
    # Nulls are hashed as an explicit flag so that (null, "a") and ("a", null) differ.
    parts = [F.col("line_no")]
    for field in STATEMENT_FIELDS:
        parts += [F.col(field).isNull(), F.coalesce(F.col(field), F.lit(""))]
    return seed_fn(*parts)


def duplicate_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads whose file is an exact copy of an earlier upload's file.

    Each file gets an order-independent fingerprint (line count and two
    sums of 64-bit line hashes, aggregated map-side). Uploads with equal
    fingerprints are candidate copies of the earliest one in batch order;
    every candidate is then verified line by line with a join on
    (original, line_no), so no false copy is reported.
    """
    hashed = lines.select(
        "upload_id",
        _line_hash(F.xxhash64).cast("decimal(38,0)").alias("_h1"),
        _line_hash(F.hash).cast("decimal(38,0)").alias("_h2"),
    )
    prints = hashed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2")
    )
    batch = uploads.select("upload_id", "uploaded_at")
    files = prints.join(batch, "upload_id")
    fingerprint = ["n_lines", "_s1", "_s2"]
    first = files.groupBy(*fingerprint).agg(
        F.min(F.struct("uploaded_at", "upload_id")).alias("_first")
    )
    candidates = files.join(first, fingerprint).filter(
        F.col("upload_id") != F.col("_first.upload_id")
    ).select("upload_id", F.col("_first.upload_id").alias("original_upload_id"), "n_lines")

    copy = lines.alias("copy")
    original = lines.alias("orig")
    pairs = candidates.alias("p")
    matched = (
        pairs.join(copy, F.col("copy.upload_id") == F.col("p.upload_id"))
        .join(
            original,
            (F.col("orig.upload_id") == F.col("p.original_upload_id"))
            & (F.col("orig.line_no") == F.col("copy.line_no"))
            & F.col("orig.date_text").eqNullSafe(F.col("copy.date_text"))
            & F.col("orig.amount_text").eqNullSafe(F.col("copy.amount_text"))
            & F.col("orig.description").eqNullSafe(F.col("copy.description"))
            & F.col("orig.balance_text").eqNullSafe(F.col("copy.balance_text")),
        )
        .groupBy(F.col("p.upload_id").alias("upload_id"))
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    verified = candidates.join(matched, "upload_id", "left").filter(
        F.coalesce("_same", F.lit(0)) == F.col("n_lines")
    )
    return verified.select("upload_id", "original_upload_id", F.col("n_lines").cast("bigint"))


def late_uploads(uploads: DataFrame, clean: DataFrame, status: DataFrame) -> DataFrame:
    """Ingested uploads whose period ends before an earlier upload's of the same account."""
    ingested = status.filter(F.col("status") == "ingested").select("upload_id")
    periods = clean.groupBy("upload_id").agg(F.max("txn_date").alias("last_date"))
    rows = (
        uploads.select("upload_id", "account_name", "uploaded_at")
        .join(ingested, "upload_id", "left_semi")
        .join(periods, "upload_id")
    )
    prior = running_max_before(
        rows,
        by=["account_name"],
        order=[F.col("uploaded_at"), F.col("upload_id")],
        bucket=("_month", F.trunc(F.col("uploaded_at").cast("date"), "month")),
        value="last_date",
        name="prior_last_date",
    )
    return prior.filter(F.col("last_date") < F.col("prior_last_date")).select(
        "upload_id", "account_name", "last_date", "prior_last_date"
    )


def balance_breaks(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose balance is not the previous balance plus the amount.

    The previous row of an account (by date, then entry_seq) is found in two
    levels. Rows are cut into buckets of one account, one day and one block
    of ``ENTRY_BLOCK`` consecutive entry_seq values; inside a bucket a window
    gives the previous row, and the first row of a bucket takes the last
    balance of the account's previous bucket, from a table of one row per
    bucket. No account, and no busy account-day, goes to a single task.
    """
    blocked = ledger.withColumn("_block", F.floor(F.col("entry_seq") / ENTRY_BLOCK))
    bucket = ["account_name", "txn_date", "_block"]
    last = blocked.groupBy(*bucket).agg(F.max_by("balance_cents", "entry_seq").alias("_last"))
    before = last.select(
        *bucket,
        F.lag("_last").over(Window.partitionBy("account_name").orderBy("txn_date", "_block")).alias("_prev_last"),
    )
    within = Window.partitionBy(*bucket).orderBy("entry_seq")
    rows = blocked.join(before, bucket).withColumn(
        "_prev", F.coalesce(F.lag("balance_cents").over(within), F.col("_prev_last"))
    )
    expected = F.col("_prev") + F.col("amount_cents")
    return rows.filter(F.col("_prev").isNotNull() & (F.col("balance_cents") != expected)).select(
        "entry_seq",
        "account_name",
        "txn_date",
        expected.alias("expected_cents"),
        "balance_cents",
        (F.col("balance_cents") - expected).alias("gap_cents"),
    )


def statement_gaps(intervals: DataFrame) -> DataFrame:
    """Uncovered day ranges inside each account's covered history.

    ``intervals`` holds (account_name, start, end) covered day ranges. They
    are visited by start; a gap opens where a range starts more than one day
    after the furthest end seen so far.
    """
    # Ties in start order do not matter: of two equal ranges only the first
    # can open a gap, whichever it is.
    furthest = running_max_before(
        intervals,
        by=["account_name"],
        order=[F.col("start"), F.col("end")],
        bucket=("_month", F.trunc("start", "month")),
        value="end",
        name="_reach",
    )
    gaps = furthest.filter(F.col("_reach").isNotNull() & (F.col("start") > F.date_add("_reach", 1)))
    return gaps.select(
        "account_name",
        F.date_add("_reach", 1).alias("gap_start"),
        F.date_sub("start", 1).alias("gap_end"),
        F.datediff(F.col("start"), F.col("_reach")).cast("bigint") - 1,
    ).toDF("account_name", "gap_start", "gap_end", "n_days")


def statement_summary(clean: DataFrame) -> DataFrame:
    """Per accepted file: period, opening and closing balance, reconciliation."""
    summary = clean.groupBy("upload_id").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.col("balance_cents") - F.col("amount_cents"), "seq").alias("opening_cents"),
        F.max_by("balance_cents", "seq").alias("closing_cents"),
        F.sum("amount_cents").alias("net_cents"),
    )
    return summary.withColumn(
        "reconciles", F.col("opening_cents") + F.col("net_cents") == F.col("closing_cents")
    )


def ledger_repeats(ledger: DataFrame) -> DataFrame:
    """Transactions recorded more than once with identical six values."""
    return (
        ledger.groupBy(*TXN_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("entry_seq").alias("first_entry_seq"))
        .filter(F.col("n_rows") > 1)
    )


def account_overview(ledger: DataFrame) -> DataFrame:
    """One summary row per account: span, size, type spellings, latest balance, uploads."""
    return ledger.groupBy("account_name").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("account_type").alias("n_types"),
        F.max_by("balance_cents", F.struct("txn_date", "entry_seq")).alias("latest_balance_cents"),
        F.countDistinct("upload_id").alias("n_uploads"),
    )


def upload_overlap(periods: DataFrame, stored: DataFrame) -> DataFrame:
    """Per upload: the days it covers, those that earlier uploads cover too, and those of the stored ledger.

    ``periods`` has one row per upload: upload_id, account_name, uploaded_at, start
    and end; ``stored`` has account_name, start and end of the ledger before all
    uploads. A day belongs to the first upload of its account that covers it, in
    batch order. That minimum is combined within each task, so only one row per
    account and day is shuffled, and no two uploads are ever compared.
    """
    first = F.min(F.struct("uploaded_at", "upload_id")).alias("_first")
    days = periods.select("account_name", F.explode(F.sequence("start", "end")).alias("_day"), "uploaded_at", "upload_id")
    owned = days.groupBy("account_name", "_day").agg(first).join(stored, "account_name", "left")
    new = owned.groupBy(F.col("_first.upload_id").alias("upload_id")).agg(
        F.count(F.lit(1)).alias("_new"), F.count_if(F.col("_day").between(F.col("start"), F.col("end"))).alias("_stored")
    )
    n_days = (F.datediff("end", "start") + 1).cast("bigint")
    return periods.join(new, "upload_id", "left").select(
        "upload_id",
        "account_name",
        n_days.alias("n_days"),
        (n_days - F.coalesce("_new", F.lit(0))).alias("overlap_days"),
        F.coalesce("_stored", F.lit(0)).alias("imported_days"),
    )
