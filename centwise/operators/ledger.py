"""The multi-account ledger: import, tagging, deduplication and append order.

The ledger L starts as the stored ledger (the legacy ledger export) and
grows by every upload's *unseen* transactions. A transaction is identified
by six values (``schemas.TXN_KEY``). Uploads are applied in batch order
(upload time, then upload id); a clean row of an upload is added unless its
six values are already in L before that upload. Because any earlier upload
holding those values either added them or found them already present, this
sequential rule is the same as: *the values are not in the stored ledger,
and this upload is the earliest in batch order whose rows hold them.* That
form needs no loop over uploads; rows are grouped once by a digest of the six values.

Repeats inside one file are all added (they share the earliest upload);
one earlier match removes every copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centwise.functions import parse_day_first
from centwise.operators.cleaning import incomplete, parse_lines, rejected_uploads
from centwise.operators.ordering import number_globally
from centwise.schemas import TXN_KEY

STORED_COLUMNS = ["file_row", *TXN_KEY]
#: Uploads (about 100 bytes each) up to which every task gets the whole upload table.
BROADCAST_UPLOADS = 2_000_000


def stored_rows(master: DataFrame) -> DataFrame:
    """The legacy ledger export with day-first dates parsed, nothing trimmed."""
    return master.select(
        "file_row",
        parse_day_first(F.col("date_text")).alias("txn_date"),
        "amount_cents",
        "description",
        "balance_cents",
        "account_name",
        "account_type",
    )


def ledger_import(master: DataFrame) -> DataFrame:
    """Typed starting ledger: ``entry_seq`` is the rank of ``file_row``."""
    numbered = number_globally(stored_rows(master), [F.col("file_row").asc()], "entry_seq")
    return numbered.select("entry_seq", *TXN_KEY)


def account_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that were assigned to an account (the others were abandoned)."""
    return uploads.filter(F.col("account_name").isNotNull()).select(
        "upload_id", "account_name", "account_type", "uploaded_at"
    )


def tag_account(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Clean rows of accepted files with their upload's account and upload time.

    One join on ``upload_id`` drops abandoned and rejected uploads and attaches the
    account. The upload table is one row per file, far smaller than the lines, so
    up to ``BROADCAST_UPLOADS`` it goes to the lines; beyond, both are shuffled.
    """
    parsed = parse_lines(lines)
    files = account_uploads(uploads).join(rejected_uploads(parsed), "upload_id", "left_anti")
    if uploads.count() <= BROADCAST_UPLOADS:
        files = F.broadcast(files)
    rows = parsed.filter(~incomplete()).select(
        "upload_id", "line_no", "txn_date", "amount_cents", "description", "balance_cents"
    )
    return rows.join(files, "upload_id")


def value_digests() -> dict[str, Column]:
    """128 bits that stand for the six ledger values; nulls count as values."""
    nulls = F.concat(*[F.col(k).isNull().cast("int").cast("string") for k in TXN_KEY])
    return {f"_digest{seed}": F.xxhash64(F.lit(seed), nulls, *TXN_KEY) for seed in (1, 2)}


def _judged(seen: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates with ``_added``: their six values are unseen and their upload holds them first.

    Rows meet by a digest of the six values, so the shuffle carries only that and
    the columns that later steps read.
    """
    old = seen.select(*TXN_KEY).withColumns(value_digests()).select("_digest1", "_digest2", F.lit(False).alias("_new"))
    new = candidates.withColumns({**value_digests(), "_new": F.lit(True)})
    own = F.struct("_new", "uploaded_at", "upload_id")
    first = F.min(own).over(Window.partitionBy("_digest1", "_digest2"))
    judged = new.unionByName(old, allowMissingColumns=True).withColumn("_added", own.eqNullSafe(first))
    return judged.where("_new").select(*candidates.columns, "_added")


def new_rows(seen: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose six values are unseen and whose upload holds them first.

    ``seen`` has the six ledger columns; ``candidates`` are tagged clean rows
    with ``upload_id`` and ``uploaded_at``. Values compare exactly (case and
    spaces count); nulls compare equal.
    """
    return _judged(seen, candidates).where("_added").drop("_added")


def new_transactions(master: DataFrame, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows that ingesting every upload appends to the stored ledger."""
    added = new_rows(stored_rows(master), tag_account(lines, uploads))
    return added.select("upload_id", "line_no", *TXN_KEY)


def append_order() -> list:
    """Order of appended rows: batch order of the upload, then oldest first."""
    return [
        F.col("uploaded_at").asc(),
        F.col("upload_id").asc(),
        F.col("txn_date").asc(),
        F.col("line_no").desc(),
    ]


def _with_stored(master: DataFrame, added: DataFrame) -> DataFrame:
    """Stored rows (``_src`` 0) and rows of uploads (``_src`` 1)."""
    return stored_rows(master).select(
        F.lit(0).alias("_src"),
        "file_row",
        F.lit(None).cast("timestamp_ntz").alias("uploaded_at"),
        F.lit(None).cast("bigint").alias("upload_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        *TXN_KEY,
    ).unionByName(
        added.select(
            F.lit(1).alias("_src"),
            F.lit(None).cast("bigint").alias("file_row"),
            F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"),
            "upload_id",
            "line_no",
            *TXN_KEY,
        )
    )


def unnumbered_ledger(master: DataFrame, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger L without ``entry_seq``, for results that need no order over all of it.

    Sums need none, and closing balances only order the rows of one account and
    day: by ``uploaded_at`` and ``upload_id`` (null for stored rows, which come
    first), then by ``place``. So filters and column pruning reach the inputs,
    and the ledger is neither sorted nor written.
    """
    first, last = F.lit(-(1 << 62)), F.lit(1 << 62)
    place = F.when(F.col("_src") == 0, F.coalesce("file_row", first)).otherwise(F.coalesce(-F.col("line_no"), last))
    rows = _with_stored(master, new_rows(stored_rows(master), tag_account(lines, uploads)))
    return rows.select(*TXN_KEY, "uploaded_at", "upload_id", place.alias("place"))


def build_ledger(master: DataFrame, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger L after ingesting every upload, numbered 1..N in append order.

    Stored rows come first by ``file_row``; each upload's added rows follow in
    batch order, oldest first within the file. Whole rows are moved once, by the
    range partition that numbers them (see ``operators.ordering.number_globally``);
    repeats are found apart and struck off there.
    """
    tagged = tag_account(lines, uploads)
    place = ["uploaded_at", "upload_id", "txn_date", "line_no"]
    repeats = _judged(stored_rows(master), tagged).where("not _added").select(*place)
    repeats = repeats.withColumns({"_src": F.lit(1), "uploaded_at": F.col("uploaded_at").cast("timestamp_ntz")})
    rows = _with_stored(master, tagged).withColumn("_repeat", F.lit(False))
    rows = rows.unionByName(repeats.withColumn("_repeat", F.lit(True)), allowMissingColumns=True)
    order = ["_src", "file_row", "uploaded_at", "upload_id", "txn_date", "_up"]
    numbered = number_globally(
        rows.withColumn("_up", -F.col("line_no")), [F.col(c) for c in order], "entry_seq", marked="_repeat"
    )
    return numbered.select("entry_seq", *TXN_KEY, "upload_id", "line_no")


def ledger_union(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union of stored and newly accepted rows, tagged by source."""
    return stored.select(*TXN_KEY, F.lit("stored").alias("source")).unionByName(
        new.select(*TXN_KEY, F.lit("new").alias("source"))
    )
