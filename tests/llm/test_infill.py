import hashlib
import re

import pytest
from pyspark.sql import functions as F

from centwise.llm import infill

TEXTS = [
    None,
    "",
    "one two  three",
    "Ünïcode wörds 😀 and 12 numbers",
    "already <P>marked",
    "a<S",
    "<",
    "nospaces" * 400,
    "many short words " * 900,
]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_skip_list_finds_every_unit(monkeypatch, block):
    monkeypatch.setattr(infill, "BLOCK", block)
    for text in TEXTS[1:]:
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        found = infill.TextSkipList(text)
        assert found.n == len(units)
        assert [found.offset(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


def test_outputs_equal_a_plain_cut_and_restore(spark):
    rows = [(i if i else None, text, "kept") for i, text in enumerate(TEXTS * 6)] + [(5, TEXTS[3], "kept")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, FORM string")
    made = infill.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("restored", infill.original_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
