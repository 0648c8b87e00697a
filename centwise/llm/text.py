"""Word hashing on UTF-8 bytes, and column helpers the corpus jobs share.

Inside Python workers a text is one byte array: words are runs of bytes that a
256-entry table does not map to code 0, and their hashes come from one running
polynomial over the bytes. Work memory follows ``BLOCK``, not the text length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 257, dtype=np.uint64)


def _folded(separators: bytes) -> np.ndarray:
    table = np.arange(1, 257, dtype=np.uint16)  # a byte's code is its value plus 1
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words between spaces, tabs and line breaks; A-Z count as a-z.
SPACED = _folded(b" \t\n\x0b\x0c\r")
#: Runs of digits, letters and non-ASCII characters; A-Z count as a-z.
ALPHANUMERIC = _folded(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def running_hash(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``total`` and ``inverse``: ``(total[j] - total[i]) * inverse[i]`` identifies bytes i..j-1."""
    up, down = _powers(max(2 * BLOCK, 1 << int(len(codes)).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * up[: len(codes)], dtype=np.uint64, out=total[1:])
    return total, down


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of non-zero codes."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(text: str | None, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of ``text``; empty arrays for null."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    hashes, starts, ends, at = [], [], [], 0
    while at < len(data):
        stop = min(at + BLOCK, len(data))
        codes = table[data[at:stop]]
        while stop < len(data) and codes[-1]:  # a block ends between words
            more = table[data[stop : stop + BLOCK]]
            gap = np.flatnonzero(more == 0)
            taken = int(gap[0]) + 1 if len(gap) else len(more)
            codes, stop = np.concatenate([codes, more[:taken]]), stop + taken
        first, end = word_bounds(codes)
        total, inverse = running_hash(codes)
        hashes.append(mix((total[end] - total[first]) * inverse[first]))
        starts.append(first + at)
        ends.append(end + at)
        at = stop
    if not hashes:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words; a shorter sequence gives one for all of it."""
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for short arrays of numbers much faster than numpy's own function."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def column(name: str) -> Column:
    """The top-level column ``name``, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken, name = {c.lower() for c in df.columns}, stem
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``df`` plus the fields ``names`` of the struct ``made``; they replace columns so named."""
    new, held = {n.lower() for n in names}, free_name(df, "made")
    both = df.withColumn(held, made)
    rest = [column(c) for c in df.columns if c.lower() not in new]
    return both.select(*rest, *[column(held).getField(n).alias(n) for n in names])


def n_words(text: Column) -> Column:
    """Number of words between spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
