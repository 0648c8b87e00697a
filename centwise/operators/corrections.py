"""Corrections of a stored ledger: duplicates that differ in spelling, and uploads made by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centwise.functions import normalise_description
from centwise.operators.ledger import BROADCAST_UPLOADS, append_order, tag_account, value_digests
from centwise.operators.ordering import number_globally
from centwise.schemas import LEDGER_COLUMNS, TXN_KEY
from centwise.session import stored


def spelling_duplicates(ledger: DataFrame) -> DataFrame:
    """``entry_seq, duplicate_of`` for every ledger row; ``duplicate_of`` is null for rows that stay.

    Rows are the same transaction if account name, day, amount and balance are equal
    and the descriptions differ in case and white space at most. Those from the source
    (an upload, or the imported ledger) that had it first stay, repeats included; the
    others are duplicates of the set's first row. The first row of each set is found by
    an aggregate, so a transaction repeated very often is reduced before the shuffle.
    """
    same = ["account_name", "txn_date", "amount_cents", "balance_cents", "_text"]
    rows = ledger.withColumn("_text", normalise_description(F.col("description"))).select("entry_seq", "upload_id", *same)
    first = rows.groupBy(*same).agg(F.min(F.struct("entry_seq", "upload_id")).alias("_first"))
    r, f = rows.alias("r"), first.alias("f")
    joined = r.join(f, [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in same])
    stays = F.col("r.upload_id").eqNullSafe(F.col("_first.upload_id"))
    return joined.select("r.entry_seq", F.when(~stays, F.col("_first.entry_seq")).alias("duplicate_of"))


def withdrawal_changes(ledger: DataFrame, uploads: DataFrame, lines: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The ledger rows that change when the uploads ``withdrawn`` (``upload_id``) are taken back.

    Their rows are ``removed``. Rows of other uploads that had been dropped as repeats
    of those are ``restored``: the rest of the ledger doesn't hold their values, and of
    the remaining uploads theirs had them first. Rows meet by a digest of their values;
    only the removed ones bring the values along, which are those of the restored rows too.
    """
    ids = withdrawn.select("upload_id").distinct()
    removed = ledger.join(ids, "upload_id", "left_semi")
    kept = ledger.join(ids, "upload_id", "left_anti")
    others = tag_account(lines, uploads.join(ids, "upload_id", "left_anti"))
    digests = value_digests()
    named = [digest.alias(name) for name, digest in digests.items()]
    rows = (
        others.select(*named, "line_no", F.struct("uploaded_at", "upload_id").alias("_own"))
        .unionByName(removed.select(*named, F.struct(*TXN_KEY).alias("_values")), allowMissingColumns=True)
        .unionByName(kept.select(*named, F.lit(True).alias("_held")), allowMissingColumns=True)
    )
    same = Window.partitionBy(*digests)
    judged = rows.select(
        "line_no", "_own", F.min("_own").over(same).alias("_first"), F.max("_held").over(same).alias("_held"), F.max("_values").over(same).alias("_values")
    )
    restored = judged.where("_own = _first and _held is null and _values is not null").select("_own.upload_id", "line_no", "_values.*")
    parts = [rows.select("upload_id", "line_no", F.lit(c).alias("change"), *TXN_KEY) for rows, c in ((removed, "removed"), (restored, "restored"))]
    return parts[0].unionByName(parts[1])


def _places(ledger: DataFrame, uploads: DataFrame, changes: DataFrame) -> DataFrame:
    """Per upload that has rows after a withdrawal (null: the imported ledger), where they go.

    ``_start`` rows come before it. ``_loose`` is true if its rows must be ranked anew,
    as it got some back or they did not follow one another from ``_from`` on; then
    ``_loose_start`` rows of such uploads come before it.
    """
    size, seq = F.count(F.lit(1)).alias("_n"), F.col("entry_seq")
    gone = changes.where("change = 'removed'").select("upload_id").distinct()
    held = ledger.groupBy("upload_id").agg(size, F.min(seq).alias("_from"), F.max(seq).alias("_to"))
    back = changes.where("change = 'restored'").groupBy("upload_id").agg(size)
    parts = held.join(gone, "upload_id", "left_anti").unionByName(back.withColumn("_back", F.lit(True)), allowMissingColumns=True)
    groups = parts.groupBy("upload_id").agg(
        F.sum("_n").alias("_n"), F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.max("_back").alias("_back")
    )
    dated = groups.join(uploads.select("upload_id", "uploaded_at"), "upload_id", "left").withColumns(
        {
            "_loose": F.col("_back").isNotNull() | (F.col("_to") - F.col("_from") + 1 != F.col("_n")),
            # Days since 1970; the imported ledger comes first, then uploads without a time.
            "_day": F.when(F.col("upload_id").isNull(), -(1 << 30)).otherwise(F.coalesce(F.unix_date(F.to_date("uploaded_at")), F.lit(1 - (1 << 30)))),
        }
    )
    dated = dated.withColumn("_n_loose", F.when(F.col("_loose"), F.col("_n")).otherwise(0))
    days = dated.groupBy("_day").agg(F.sum("_n").alias("_d"), F.sum("_n_loose").alias("_d_loose"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_d", "_d_loose")])
    before = Window.partitionBy("_day").orderBy("uploaded_at", "upload_id").rowsBetween(Window.unboundedPreceding, -1)
    start, loose_start = [
        F.col(day) + F.coalesce(F.sum(n).over(before), F.lit(0)) for day, n in (("_d", "_n"), ("_d_loose", "_n_loose"))
    ]
    placed = dated.join(days, "_day").withColumns({"_start": start, "_loose_start": loose_start})
    return placed.select(F.col("upload_id").alias("_upload"), "uploaded_at", "_from", "_loose", "_start", "_loose_start")


def ledger_after_withdrawal(ledger: DataFrame, uploads: DataFrame, changes: DataFrame) -> DataFrame:
    """``ledger`` after ``withdrawal_changes``, numbered as if the withdrawn uploads had never been made.

    An upload's rows stand together in the ledger, so most uploads move as a whole.
    Only the rows of those that got some back are sorted.
    """
    places = stored(_places(ledger, uploads, changes), "places")
    if uploads.count() <= BROADCAST_UPLOADS:
        places = F.broadcast(places)
    kept = ledger.withColumnRenamed("entry_seq", "_was")
    rows = kept.unionByName(changes.where("change = 'restored'").drop("change"), allowMissingColumns=True)
    moved = kept.join(places.where("not _loose"), F.col("upload_id").eqNullSafe(F.col("_upload")))
    moved = moved.withColumn("entry_seq", F.col("_start") + F.col("_was") - F.col("_from") + 1)
    loose = rows.join(places.where("_loose"), F.col("upload_id").eqNullSafe(F.col("_upload")))
    imported = F.when(F.col("upload_id").isNull(), F.col("_was"))
    order = [F.col("upload_id").isNotNull().asc(), imported.asc(), *append_order()]
    ranked = number_globally(loose, order, "_rank").withColumn("entry_seq", F.col("_start") + F.col("_rank") - F.col("_loose_start"))
    return moved.select(*LEDGER_COLUMNS).unionByName(ranked.select(*LEDGER_COLUMNS))
