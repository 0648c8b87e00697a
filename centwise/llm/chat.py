"""Format conversations as training texts that fit a token budget.

Turns are laid end to end by a running sum of their tokens and cut into spans
that end between turns. Each span becomes one window: the conversation's system
turn, as many of the turns before the span as the history budget holds, then the
span. Only assistant turns of the span itself are training targets, so every
assistant text is learned once however often it is repeated as history.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. Inside texts and roles ``<|`` becomes ``<\\|`` (one backslash more where
some stand there), so no text can open or close a turn, and every text can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centwise.llm.sharding import number_rows

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def estimated_tokens() -> Column:
    """A quarter of the text's bytes, and four tokens for the marks of the turn."""
    return F.ceil(F.octet_length("text") / 4) + 4


def format_conversations(
    turns: DataFrame, budget: int = 1024, history: int = 256, tokens: Column | None = None
) -> DataFrame:
    """One row per window: ``conv_id, window, text, repeated, targets``.

    ``turns`` has ``conv_id, turn, role, text``; ``tokens`` counts a turn's
    tokens from ``role`` and ``text``. ``repeated`` is the number of leading
    turns that an earlier window held as new, ``targets`` the character ranges
    (``first`` from 0, ``length``) under the loss. A window keeps to ``budget``
    unless one turn, or the system turn, is too long for it; such a turn is
    kept whole. Null roles and texts count as empty, rows of a null ``conv_id``
    form one conversation, and turns with equal numbers are ordered by role and
    text. Other columns are ignored.
    """
    clean = turns.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ).withColumn("tokens", (tokens if tokens is not None else estimated_tokens()).cast("bigint"))
    laid, _ = number_rows(clean, ["conv_id", "turn", "role", "text"], "place", running="tokens")
    first = laid.groupBy("conv_id").agg(
        F.min("place").alias("base_place"),
        F.min("tokens_before").alias("base"),
        F.min_by(F.when(F.col("role") == "system", F.struct("text", "tokens")), "place").alias("system"),
    )
    first = first.withColumn("step", F.greatest(F.lit(1), budget - history - F.coalesce("system.tokens", F.lit(0))))
    lead = F.col("l.conv_id").eqNullSafe(F.col("f.conv_id"))
    at = laid.alias("l").join(first.alias("f"), lead).select("l.*", "base_place", "base", "system", "step")
    at = at.withColumns({"start": F.col("tokens_before") - F.col("base"), "is_system": F.col("place") == F.col("base_place")})
    at = at.withColumn("is_system", F.col("is_system") & F.col("system").isNotNull())
    # a turn that crosses the end of a cell of ``step`` tokens stands alone between its neighbours
    cell = F.floor(F.col("start") / F.col("step"))
    crosses = F.floor((F.col("start") + F.greatest("tokens", F.lit(1)) - 1) / F.col("step")) > cell
    at = at.withColumn("window", cell * 2 + crosses.cast("int"))
    spans = at.groupBy("conv_id", "window").agg(
        F.min("start").alias("opens"), F.max("is_system").alias("has_system"), F.first("system").alias("system")
    )
    turn = F.struct(F.lit(2).alias("part"), "place", "role", "text")
    fresh = at.select("conv_id", "window", turn.alias("turn"))
    near = at.where(~F.col("is_system")).select(
        "conv_id",
        "start",
        (F.col("start") + F.col("tokens")).alias("stop"),
        F.struct(F.lit(1).alias("part"), "place", "role", "text").alias("turn"),
        F.explode(F.sequence(F.floor(F.col("start") / history), F.floor(F.col("start") / history) + 1)).alias("near"),
    )
    opening = spans.withColumn("near", F.floor(F.col("opens") / history)).alias("s")
    past = near.alias("n").join(
        opening,
        F.col("n.conv_id").eqNullSafe(F.col("s.conv_id"))
        & (F.col("n.near") == F.col("s.near"))
        & (F.col("n.stop") <= F.col("s.opens"))
        & (F.col("n.start") + history >= F.col("s.opens")),
    )
    kept = spans.where("system is not null and not has_system").select(
        "conv_id",
        "window",
        F.struct(F.lit(0), F.lit(0).cast("bigint"), F.lit("system"), "system.text").alias("turn"),
    )
    gathered = fresh.union(past.select("s.conv_id", "s.window", "n.turn")).union(kept)
    windows = gathered.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return _rendered(windows)


def _rendered(windows: DataFrame) -> DataFrame:
    """Lay out the turns of each window and mark the new assistant texts."""

    def head(turn: Column) -> Column:
        role = F.replace(F.replace(escape(turn["role"]), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
        return F.concat(F.lit(START), role, F.lit("\n"))

    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            head(t).alias("head"),
            escape(t["text"]).alias("body"),
            ((t["part"] == 2) & (t["role"] == "assistant")).alias("target"),
        ),
    )
    laid = windows.withColumn("pieces", pieces)
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(
                p["target"],
                F.concat(
                    done["spans"],
                    F.array(F.struct((done["at"] + F.length(p["head"])).alias("first"), F.length(p["body"]).alias("length"))),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )["spans"]
    return laid.select(
        "conv_id",
        "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["part"] < 2)).alias("repeated"),
        spans.alias("targets"),
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window."""
    turns = []
    for piece in text.split(END)[:-1]:
        role, _, body = piece.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(body)))
    return turns


DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def read_conversations(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: digests of all turns once and of all text under the loss.

    Windows are read in order and hashed as they pass, so a conversation of any
    length needs the memory of one batch of windows.
    """
    key = windows.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *[f.split()[0] for f in DIGESTS.split(", ")]]
        types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        now, done = None, []

        def batch(rows: list, kind: pa.DataType) -> pa.RecordBatch:
            columns = zip(*[(r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]) for r in rows])
            return pa.RecordBatch.from_arrays([pa.array(c, t or kind) for c, t in zip(columns, types)], names)

        for rows in batches:
            kind = rows.schema.field("conv_id").type
            for row in rows.to_pylist():
                if now is None or now[0] != row["conv_id"]:
                    if now is not None:
                        done.append(now)
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"])[row["repeated"] :]:
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                for span in row["targets"]:
                    text = unescape(row["text"][span["first"] : span["first"] + span["length"]])
                    now[3] += len(text)
                    now[4].update(text.encode("utf-8", "surrogatepass"))
                now[5] += len(row["text"])
            if done:
                yield batch(done, kind)
                done = []
        if now is not None:
            yield batch([now], kind)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, f"conv_id {key}, {DIGESTS}")
