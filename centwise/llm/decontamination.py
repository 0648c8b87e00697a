"""Find and remove benchmark passages in a corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
Every run of ``width`` benchmark words (or a shorter item as a whole) is a
window. The windows' hashes go to every task as one sorted array; each document
looks up the hashes of its own windows and compares the words of every hit, so
a hash collision never counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.llm.text import ALPHANUMERIC, column, free_name, gram_hashes, with_fields, word_hashes
from centwise.session import fresh_folder

FIELDS = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<first:int,last:int>>"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _words_of(text: str) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    data = text.encode("utf-8", "surrogatepass")
    return data.translate(_LOWER), *word_hashes(text, ALPHANUMERIC)


class WindowSet:
    """The word windows of some benchmark items: hashes by width, and each window's words and items."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.items: dict[tuple[bytes, ...], set[str]] = {}
        by_width: dict[int, set[int]] = {}
        for item, text in items:
            data, hashes, starts, ends = _words_of(text or "")
            if not len(hashes):
                continue
            words = [data[a:b] for a, b in zip(starts, ends)]
            size = min(width, len(words))
            for at, key in enumerate(gram_hashes(hashes, size).tolist()):
                self.items.setdefault(tuple(words[at : at + size]), set()).add(str(item))
                by_width.setdefault(size, set()).add(key)
        self.hashes = {k: np.sort(np.fromiter(v, np.uint64, len(v))) for k, v in by_width.items()}

    def find(self, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Word count, hit words, items found, and the hit byte ranges of ``text``."""
        data, hashes, starts, ends = _words_of(text or "")
        cover, found = np.zeros(len(hashes) + 1, np.int64), set()
        for size, keys in self.hashes.items():
            if len(hashes) < size:
                continue
            grams = gram_hashes(hashes, size)
            at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
            for i in np.flatnonzero(keys[at] == grams).tolist():
                items = self.items.get(tuple(data[a:b] for a, b in zip(starts[i : i + size], ends[i : i + size])))
                if items:
                    found |= items
                    cover[i] += 1
                    cover[i + size] -= 1
        hit = np.cumsum(cover[:-1]) > 0
        edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
        spans = [(int(starts[a]), int(ends[b - 1])) for a, b in zip(edges[0::2], edges[1::2])]
        return len(hashes), int(hit.sum()), sorted(found), spans


def benchmark_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in runs of at most ``block_bytes`` of text (or one item), read one partition at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        length = len((row[1] or "").encode("utf-8", "surrogatepass"))
        if block and size + length > block_bytes:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += length
    yield block


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, item: str = "item_id", block_bytes: int = 16 << 20
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` (hit byte ranges) to every document.

    The benchmark is broadcast in blocks of at most ``block_bytes`` of text, one
    pass over the documents for each block, so the broadcast stays bounded
    however large the benchmark is. Results of earlier passes are written to
    the shared folder in between. A null or wordless text has no words and no
    hits; items without words match nothing; repeated items and repeated
    documents are each reported. Input columns with these four names are
    replaced, other columns stay.
    """
    spark = docs.sparkSession
    text, before = F.col("text"), None
    for block in benchmark_blocks(benchmark.select(column(item).cast("string"), "text"), block_bytes):
        windows = spark.sparkContext.broadcast(WindowSet(block, width))

        @F.pandas_udf(FIELDS)
        def find(texts: pd.Series) -> pd.DataFrame:
            found = [windows.value.find(t) for t in texts]
            return pd.DataFrame(found, columns=["n_words", "n_hit", "item_ids", "spans"])

        if before is None:
            found = with_fields(docs, find(text), ["n_words", "n_hit", "item_ids", "spans"])
        else:
            found = _merged(before, find)
        before = found
    return found


def _merged(before: DataFrame, find) -> DataFrame:
    """One more pass over documents that carry the hits of earlier blocks."""
    folder = fresh_folder(before.sparkSession, "decontamination")
    before.write.parquet(folder)
    kept = before.sparkSession.read.parquet(folder)
    new = free_name(kept, "new")
    both = kept.withColumn(new, find(F.col("text")))

    @F.pandas_udf("n_hit bigint, spans array<struct<first:int,last:int>>")
    def union(texts: pd.Series, old: pd.Series, more: pd.Series) -> pd.DataFrame:
        out = []
        for text, a, b in zip(texts, old, more):
            spans: list[list[int]] = []
            for first, last in sorted((int(s["first"]), int(s["last"])) for s in [*a, *b]):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], last)
                else:
                    spans.append([first, last])
            _, starts, _ = word_hashes(text, ALPHANUMERIC)
            out.append((sum(int(np.sum((starts >= f) & (starts < e))) for f, e in spans), [tuple(s) for s in spans]))
        return pd.DataFrame(out, columns=["n_hit", "spans"])

    joined = free_name(both, "joined")
    items = F.array_sort(F.array_union("item_ids", column(new)["item_ids"]))
    return (
        both.withColumn(joined, union("text", "spans", column(new)["spans"]))
        .withColumns({"item_ids": items, "n_hit": column(joined)["n_hit"], "spans": column(joined)["spans"]})
        .drop(new, joined)
    )


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, whole: bool = True) -> DataFrame:
    """The documents without benchmark text, in their own columns.

    ``whole`` drops every document with a hit; otherwise only the hit spans
    are cut out of its text. Documents without hits come back unchanged.
    """
    found = find_benchmark_text(docs, benchmark, width)
    if whole:
        return found.where("n_hit = 0").select(*[column(c) for c in docs.columns])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, hits in zip(texts, spans):
            if text is not None and len(hits):
                data = text.encode("utf-8", "surrogatepass")
                edges = [0, *[e for s in hits for e in (int(s["first"]), int(s["last"]))], len(data)]
                text = b"".join(data[a:b] for a, b in zip(edges[0::2], edges[1::2])).decode("utf-8", "surrogatepass")
            out.append(text)
        return pd.Series(out, dtype=object)

    return found.withColumn("text", cut("text", "spans")).select(*[column(c) for c in docs.columns])
