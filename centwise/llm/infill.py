"""Fill-in-the-middle texts: a text cut at two places, its middle moved to the end.

Cuts fall between units: runs of letters A-Z, and every other character alone. A
skip list over the text finds them. The text itself is its lowest lane; the lanes
above hold one node for every 32 of the lane below, with its width in units and in
code points. A descent adds up widths until it stands at the wanted unit, so no
list of all units is kept.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centwise.llm.text import column, free_name, with_fields

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
STRIDE = 32
BLOCK = 1 << 20  # code points looked at together
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class TextSkipList:
    """Finds where the unit of any rank starts in ``text``."""

    def __init__(self, text: str):
        self.text = text
        starts, self.n = [np.zeros(0, np.int64)], 0
        letter_before = False
        for at in range(0, len(text), BLOCK):
            codes = np.frombuffer(text[at : at + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
            letter = ((codes | 32) - np.uint32(97)) < 26
            inside = letter & np.concatenate([[letter_before], letter[:-1]])
            first = np.flatnonzero(~inside)
            starts.append(first[-self.n % STRIDE :: STRIDE] + at)
            self.n += len(first)
            letter_before = bool(letter[-1])
        nodes = np.concatenate(starts)
        units = np.full(len(nodes), STRIDE)
        if len(nodes):
            units[-1] = self.n - STRIDE * (len(nodes) - 1)
        self.lanes = [(units, np.diff(nodes, append=len(text)))]
        while len(self.lanes[-1][0]) > STRIDE:
            below = self.lanes[-1]
            heads = np.arange(0, len(below[0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(width, heads) for width in below))

    def offset(self, rank: int) -> int:
        """Code points before the unit of ``rank`` (from 0); all of them for the rank after the last."""
        if rank >= self.n:
            return len(self.text)
        node = passed = 0
        for units, points in reversed(self.lanes):
            node *= STRIDE
            while units[node] <= rank:
                rank -= int(units[node])
                passed += int(points[node])
                node += 1
        for _ in range(rank):
            passed = UNIT.match(self.text, passed).end()
        return passed


def cut_texts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Units of each text, and the offsets of the two cuts that the draws ``one`` and ``other`` name."""
    rows = []
    for t, a, b in zip(text, one, other):
        units = TextSkipList(t)
        low, high = sorted((a % (units.n + 1), b % (units.n + 1)))
        rows.append((units.n, units.offset(low), units.offset(high)))
    return pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")


def fill_in_middle(docs: DataFrame, seed: str = "1", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``docs`` plus ``n, form, prefix_chars, middle_chars, output``.

    ``docs`` has ``doc_id`` and ``text``. ``n`` counts the units of the text.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle:
    ``suffix_first`` percent of the cut texts) or ``plain``: the text as it is, for
    ``plain`` percent of all texts, for null and empty texts and for those that hold
    a marker. Lengths are in code points, null for plain texts. Form and cuts follow
    from ``seed`` and ``doc_id`` alone, so reruns agree and rows with one id are cut
    by the same draws; a null id draws as an empty one. New columns replace columns
    of the same name.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")

    held = free_name(docs, "cut")
    cut = docs.withColumn(held, F.pandas_udf(cut_texts, "n bigint, first bigint, second bigint")(text, draw(0), draw(1)))
    first, second = (column(held)[c].cast("int") for c in ("first", "second"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= 100 - plain), "plain")
        .when(draw(3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    made = F.struct(
        column(held)["n"].alias("n"),
        form.alias("form"),
        F.when(form != "plain", first.cast("bigint")).alias("prefix_chars"),
        F.when(form != "plain", (second - first).cast("bigint")).alias("middle_chars"),
        F.when(form == "plain", text)
        .when(form == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
        .alias("output"),
    )
    return with_fields(cut, made, ["n", "form", "prefix_chars", "middle_chars", "output"]).drop(held)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    moved, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(second: str) -> tuple[Column, Column]:
        return F.substring(F.substring_index(moved, second, 1), 4, 2**31 - 1), F.substring_index(moved, second, -1)

    prefix, suffix = parts(SUFFIX)
    late_suffix, late_prefix = parts(PREFIX)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(prefix, middle, suffix))
        .otherwise(F.concat(late_prefix, middle, late_suffix))
    )
