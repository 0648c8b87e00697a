"""Remove every passage of a corpus that stands earlier in it, to the byte.

The corpus is parsed into phrases by a rolling hash, as prefix-free parsing does.
In each 100-byte string the 32 bytes with the smallest rolling hash are its
trigger; neighbouring strings with one trigger form a phrase. Equal strings have
equal triggers at equal places, wherever they stand. So corpus order is settled in
two steps, and text seen before is never compared byte by byte:

* the parse: of equal phrases, all but the first in the corpus are repeats;
* the dictionary: among first phrases that share a trigger but differ, strings
  are ordered by content digest and place, and all but the first are repeats.

A passage that stands in many documents gives one trigger a differing phrase in
each. Such a trigger is never gathered: tasks settle their own repeats first, pass
on a few of its phrases, and deal its strings by their digests.

Equality is by 64-bit digests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.llm.linking import written
from centwise.llm.text import BLOCK, column, free_name, mix, running_hash, with_fields

TRIGGER = 32
#: Text bytes whose phrases one task gathers.
SHARE = 16 << 20
_PLACE = np.uint64((1 << 22) - 1)
#: A trigger with this many differing phrases has its strings dealt by digest.
FEW = 64
RUN = "at bigint, tie bigint, first bigint, last bigint"
STRING = ("at", "tie", "first", "whole")


def _digest(total: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[start]) * down[start])


def phrases(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """First and last string start of every phrase, its trigger's digest and its own."""
    found: list[tuple[np.ndarray, ...]] = []
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        codes = data[at : at + BLOCK + length - 1].astype(np.int64)
        total, down = running_hash(codes)
        n = len(codes) - TRIGGER + 1
        grams = mix((total[TRIGGER:] - total[:-TRIGGER]) * down[:n])
        least = (grams & ~_PLACE) | np.arange(n, dtype=np.uint64)
        span, width = length - TRIGGER + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        trigger = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(trigger, prepend=-1))
        last = np.append(first[1:], len(trigger)) - 1
        whole = _digest(total, down, first, last + length)
        inside = (trigger[first] - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64)
        found.append((first + at, last + at, grams[trigger[first]], mix(whole ^ mix(inside))))
    names = ("first", "last", "key", "whole")
    if not found:
        return dict(zip(names, (np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))))
    return dict(zip(names, map(np.concatenate, zip(*found))))


def _repeats(content: list[np.ndarray], place: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Corpus order: rows sorted by content, then place; where a content begins; which rows repeat an earlier place."""
    order = np.lexsort([*place[::-1], *content[::-1]])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in content:
        new[1:] |= c[order][1:] != c[order][:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = np.zeros(len(order), bool)
    for p in place:
        later |= p[order] != p[order][start]
    return order, new, later


def _joined(r: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Runs ``at, tie, first, last`` in corpus order, those that touch made one."""
    order = np.lexsort([r["first"], r["tie"], r["at"]])
    at, tie, first, last = (r[n][order] for n in ("at", "tie", "first", "last"))
    new = np.ones(len(order), bool)
    new[1:] = (at[1:] != at[:-1]) | (tie[1:] != tie[:-1]) | (first[1:] > last[:-1] + 1)
    return {"at": at[new], "tie": tie[new], "first": first[new], "last": last[np.roll(new, -1)]}


def _strings(pieces: pd.DataFrame, length: int) -> dict[str, np.ndarray]:
    """Place and digest of every ``length``-byte string of the pieces ``at, tie, first, data``."""
    size = pieces["data"].map(len).to_numpy(np.int64)
    total, down = running_hash(np.frombuffer(b"".join(pieces["data"]), np.uint8).astype(np.int64))
    count = size - length + 1
    owner = np.repeat(np.arange(len(pieces)), count)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = (np.cumsum(size) - size)[owner] + inside
    at, tie, first = (pieces[n].to_numpy(np.int64)[owner] for n in ("at", "tie", "first"))
    return {"at": at, "tie": tie, "first": first + inside, "whole": _digest(total, down, start, start + length)}


def _repeated_strings(r: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Runs of the strings that also start at an earlier place."""
    order, _, later = _repeats([r["whole"]], [r["at"], r["tie"], r["first"]])
    again = {n: r[n][order[later]] for n in ("at", "tie", "first")}
    return _joined(again | {"last": again["first"]})


def _pack(columns: dict[str, np.ndarray]) -> dict[str, bytes]:
    """Columns as bytes; places as differences, which compress well."""
    return {n: (c if n in ("key", "whole") else np.diff(c, prepend=0)).tobytes() for n, c in columns.items()}


def _unpack(rows: pd.DataFrame, names: tuple[str, ...]) -> dict[str, np.ndarray]:
    kinds = {"key": np.uint64, "whole": np.uint64}
    read = {n: [np.frombuffer(x, kinds.get(n, np.int64)) for x in rows[n]] for n in names}
    none = {n: np.zeros(0, kinds.get(n, np.int64)) for n in names}
    return {n: np.concatenate([none[n], *(v if n in kinds else map(np.cumsum, v))]) for n, v in read.items()}


def _dealt(columns: dict[str, np.ndarray], share: np.ndarray) -> list[dict]:
    """One packed row for each share that has any."""
    order = np.argsort(share, kind="stable")
    cuts = np.flatnonzero(np.diff(share[order], prepend=-1))
    return [{"share": int(share[o[0]])} | _pack({n: c[o] for n, c in columns.items()}) for o in np.split(order, cuts)[1:]]


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """``at, tie, first, last``: starts of ``length``-byte strings that also start earlier, as runs.

    ``docs`` has ``at, tie, data``: place in the corpus order, and the bytes.
    """
    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shares = max(1, -(-size // SHARE))
    place, names = ("at", "tie", "first", "last"), ("at", "tie", "first", "last", "key", "whole")

    def parse(batches):
        held: list[dict[str, np.ndarray]] = []
        kept = 0

        def packed() -> pd.DataFrame:
            rows = {n: np.concatenate([h[n] for h in held]) for n in names}
            order, new, later = _repeats([rows["key"], rows["whole"]], [rows["at"], rows["tie"], rows["first"]])
            known = _joined({n: rows[n][order[later]] for n in place})
            one = order[new]
            _, begin, group = np.unique(rows["key"][one], return_index=True, return_inverse=True)
            by = rows["key"].copy()
            extra = one[np.arange(len(one)) - begin[group] >= FEW]
            by[extra] = rows["whole"][extra]
            one.sort()
            out = _dealt({n: c[one] for n, c in rows.items()}, (by[one] % np.uint64(shares)).astype(np.int64))
            if len(known["at"]):
                out.append({"share": int(rows["key"][0] % np.uint64(shares)), "key": None, "whole": None} | _pack(known))
            return pd.DataFrame(out, columns=["share", *names])

        for batch in batches:
            for at, tie, data in zip(batch["at"], batch["tie"], batch["data"]):
                found = phrases(np.frombuffer(data, np.uint8), length)
                if n := len(found["first"]):
                    held.append(found | {"at": np.full(n, at), "tie": np.full(n, tie)})
                    kept += n
                if kept > 300_000:
                    yield packed()
                    held, kept = [], 0
        if held:
            yield packed()

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        own, known = np.uint64(rows["share"].iloc[0]), rows["key"].isna()
        r = _unpack(rows[~known], names)
        _, group, count = np.unique(r["key"], return_inverse=True, return_counts=True)
        shared = (count[group] > 1) | (r["key"] % np.uint64(shares) != own)
        r = {n: c[shared] for n, c in r.items()}
        order, new, later = _repeats([r["key"], r["whole"]], [r["at"], r["tie"], r["first"]])
        r = {n: c[order] for n, c in r.items()}
        _, group = np.unique(r["key"], return_inverse=True)
        kinds = np.bincount(group, weights=new)[group]
        many = (kinds >= FEW) | (r["key"] % np.uint64(shares) != own)  # here by content, as its trigger had FEW already
        out = pd.DataFrame({n: r[n] for n in place} | {"key": pd.array(r["key"].view(np.int64), "Int64"), "many": many})
        out.loc[later, "key"] = pd.NA
        done = pd.DataFrame(_unpack(rows[known], place))
        done = done.assign(key=pd.array([pd.NA] * len(done), "Int64"), many=False)
        return pd.concat([out[later | (new & (many | (kinds > 1)))], done])

    packed = ", ".join(["share bigint", *[f"{n} binary" for n in names]])
    settled = docs.mapInPandas(parse, packed).groupBy("share").applyInPandas(settle, f"{RUN}, key bigint, many boolean")
    runs = written(settled, "phrases")

    opened = F.sort_array(F.collect_list(F.struct("first", "last", "key", "many"))).alias("open")
    first = runs.where("key is not null").groupBy("at", "tie").agg(opened)
    columns = ["kind", "share", "key", "at", "tie", "first", "last", "data"]

    def cut(batches):
        """Pieces of text by trigger; strings of frequent triggers by digest, and runs of those settled here."""
        held: list[tuple] = []

        def deal() -> pd.DataFrame:
            r = _strings(pd.DataFrame(held, columns=columns), length)
            order, new, later = _repeats([r["whole"]], [r["at"], r["tie"], r["first"]])
            again = {n: c[order[later]] for n, c in r.items()}
            known = pd.DataFrame(_joined(again | {"last": again["first"]}))
            known = known.assign(kind="run", share=np.arange(len(known)) % shares, key=0, data=None)
            one = np.sort(order[new])
            parts = _dealt({n: c[one] for n, c in r.items()}, (r["whole"][one] % np.uint64(shares)).astype(np.int64))
            rows = [("strings", p["share"], 0, 0, 0, 0, 0, b"".join(p[n] for n in STRING)) for p in parts]
            return pd.concat([pd.DataFrame(rows, columns=columns), known[columns]])

        for batch in batches:
            rows = []
            for at, tie, data, found in zip(batch["at"], batch["tie"], batch["data"], batch["open"]):
                for r in found:
                    piece = data[r["first"] : r["last"] + length]
                    row = ("piece", r["key"] % shares, r["key"], at, tie, r["first"], r["last"], piece)
                    (held if r["many"] else rows).append(row)
                    if len(held) * 2 * length > BLOCK:
                        yield deal()
                        held = []
            yield pd.DataFrame(rows, columns=columns)
        if held:
            yield deal()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        dealt = [np.frombuffer(x, np.int64).reshape(len(STRING), -1) for x in rows["data"][rows["kind"] == "strings"]]
        dealt = pd.DataFrame([dict(zip(STRING, map(bytes, x))) for x in dealt], columns=STRING)
        out = [rows.loc[rows["kind"] == "run", list(place)], pd.DataFrame(_repeated_strings(_unpack(dealt, STRING)))]
        rows = rows[rows["kind"] == "piece"].sort_values("key", ignore_index=True)
        jumps = np.flatnonzero(np.diff(rows["key"].to_numpy())) + 1  # a step ends between triggers
        ends = np.cumsum(rows["data"].map(len).to_numpy(np.int64))
        steps, last = [0], 0
        for j in jumps:
            if ends[j - 1] - last > BLOCK:
                steps.append(int(j))
                last = ends[j - 1]
        for a, b in zip(steps, [*steps[1:], len(rows)]):
            out.append(pd.DataFrame(_repeated_strings(_strings(rows.iloc[a:b], length))))
        return pd.concat(out)

    pieces = docs.join(first, ["at", "tie"]).mapInPandas(cut, f"kind string, share bigint, key bigint, {RUN}, data binary")
    more = pieces.groupBy("share").applyInPandas(compare, RUN)
    return runs.where("key is null").drop("key", "many").union(more)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans, kept`` to every document.

    A byte is removed if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller ``doc_id`` or further up in the same
    one. ``kept`` (binary, as a cut can fall inside a character) holds the other
    bytes, ``n_spans`` counts the runs removed. Null texts count as empty.
    Documents without ``doc_id`` come last, documents sharing one are ordered by
    checksum, and rows that repeat id and text count as one document. Columns of
    the input with the names added are replaced.
    """
    at, tie = free_name(docs, "corpus_at"), free_name(docs, "corpus_tie")
    bytes_ = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.withColumns({at: F.coalesce("doc_id", F.lit(2**63 - 1)), tie: F.crc32(bytes_)})
    runs = repeated_runs(placed.select(column(at).alias("at"), column(tie).alias("tie"), bytes_.alias("data")), length)
    gone = free_name(docs, "gone")
    marks = runs.groupBy(F.col("at").alias(at), F.col("tie").alias(tie)).agg(
        F.collect_list(F.struct("first", "last")).alias(gone)
    )

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, marked in zip(texts, found):
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if marked is not None and len(marked):
                np.add.at(edges, [r["first"] for r in marked], 1)
                np.add.at(edges, [r["last"] + length for r in marked], -1)
            drop = np.cumsum(edges[:-1]) > 0
            spans = int(drop[:1].sum() + (drop[1:] & ~drop[:-1]).sum())
            out.append((len(data), int(drop.sum()), spans, data[~drop].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = placed.join(marks, [at, tie], "left")
    return with_fields(joined, remove("text", column(gone)), ["n_bytes", "n_removed", "n_spans", "kept"]).drop(at, tie, gone)
