"""A quality classifier: hashed word n-grams, logistic regression, follow-the-regularised-leader.

A text's features are its distinct runs of one and two words, and its distinct
runs of one to three word shapes. A shape says which kinds of characters a word
holds, which punctuation ends it, and whether it repeats the word before, so
shouting, tables and stuttering are seen in words never met before. Features are
hashed to indexes into one weight vector; a score is their sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.llm.text import SPACED, distinct, gram_hashes, with_fields, word_hashes

BITS = 20
#: Kinds of characters: a-z, A-Z, digits, ASCII punctuation, first and later bytes of other characters.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 8
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123] = 4, 2, 1
_KINDS[0xC0:], _KINDS[0xA0:0xC0] = 16, 32


def features(text: str | None) -> tuple[np.ndarray, tuple[int, ...]]:
    """Feature indexes of a text in groups, and the groups' sizes; only the constant feature when it has no words.

    All features of a group have one value (see ``group_values``), so a text takes four bytes for each.
    """
    words, starts, ends = word_hashes(text, SPACED)
    if not len(words):
        return np.zeros(1, np.int32), (1,)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shapes = np.bitwise_or.reduceat(_KINDS[data], starts).astype(np.uint64)
    last = data[ends - 1]
    shapes |= np.where(_KINDS[last] == 8, last, 0).astype(np.uint64) << np.uint64(6)
    shapes[1:] |= (words[1:] == words[:-1]).astype(np.uint64) << np.uint64(14)
    index = [np.zeros(1, np.int32)]
    for runs in ([gram_hashes(words, n) for n in (1, 2)], [gram_hashes(shapes + np.uint64(1), n) for n in (1, 2, 3)]):
        index.append(distinct((np.concatenate(runs) & np.uint64((1 << BITS) - 1)).astype(np.int32)))
    return np.concatenate(index), tuple(map(len, index))


def group_values(sizes: tuple[int, ...]) -> np.ndarray:
    """The value of every feature: groups of any size have length 1."""
    return np.repeat(np.array(sizes, float) ** -0.5, sizes)


def fit(examples: list[tuple[np.ndarray, tuple[int, ...], int]], passes: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights after ``passes`` over the examples, one leader update for each; both labels count alike in sum."""
    lean, power = np.zeros(1 << BITS), np.zeros(1 << BITS)
    good = sum(e[2] for e in examples)
    heavy = {0: max(1.0, good / max(1, len(examples) - good)), 1: max(1.0, (len(examples) - good) / max(1, good))}

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for index, sizes, label in examples:
            value = group_values(sizes)
            z, n = lean[index], power[index]
            now = weights(z, n)
            slope = heavy[label] * (1 / (1 + np.exp(-np.clip(now @ value, -30, 30))) - label) * value
            more = n + slope * slope
            lean[index] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * now
            power[index] = more
    return weights(lean, power).astype(np.float32)


def train(
    docs: DataFrame, labels: DataFrame, sample: int = 16_000, passes: int = 3, rate: float = 0.5, l1: float = 0.05
) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id, quality``; null labels are ignored).

    About ``sample`` labelled documents are used at most, chosen by a hash of
    their id, so one task holds a bounded set. Labels repeated for a document
    count each. Without any labels every text scores 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality", F.xxhash64("doc_id").alias("k"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(k, *features(t), int(q)) for b in batches for t, q, k in zip(b["text"], b["quality"], b["k"])]
        examples.sort(key=lambda e: (e[0], e[3], len(e[1])))
        weights = fit([e[1:] for e in examples], passes, rate, l1, 1.0)
        yield pd.DataFrame({"weights": [weights.tobytes()]})

    learned = rows.repartition(1).mapInPandas(learn, "weights binary").first()
    return np.frombuffer(learned[0], np.float32) if learned else np.zeros(1 << BITS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``: the chance, 0 to 1, that a text is of good quality.

    Null and empty texts get the score of the constant feature. An input column
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        table = shared.value
        sums = [float(table[index] @ group_values(sizes)) for index, sizes in map(features, texts)]
        return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(sums, -30, 30)))})

    return with_fields(docs, score("text"), ["score"])
