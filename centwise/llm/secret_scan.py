"""Find secrets in texts: three fixed patterns, and literals given to sensitive names.

The lexer reads assignments of source code and configuration files (``name =
"literal"``, ``"name": "literal"``, ``NAME=value``) into pairs of a name and its
literals. A name used as a value stands for what it was last given, so a literal
that reaches a sensitive name through other constants is found where it is
written. Literals are scored by the words of that name and by their entropy.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.llm.text import with_fields

#: Kind, pattern, the group whose length counts and its least length, in order of kinds.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
)
#: Kind of the literals that only the lexer finds; it sorts after the others.
LITERAL = "literal"

#: How much a word makes a name sensitive; words for what merely describes a secret count against it.
NAME_WORDS = {
    **dict.fromkeys(["password", "passwd", "passphrase", "pwd", "secret", "credential", "credentials", "apikey"], 3),
    **dict.fromkeys(["token"], 2),
    **dict.fromkeys(["api", "key", "auth", "private", "access", "signing", "encryption"], 1),
    **dict.fromkeys(["count", "length", "limit", "max", "min", "name", "file", "path", "url", "hint", "type", "public"], -3),
}
#: Score from which a literal counts as a secret: the name's weight, less for under 40 bits of entropy.
LEAST_SCORE = 1.5

_PAIR = re.compile(
    r"""(?<!\w)(?<!\w[.-])(?P<name>[^\W\d][\w.-]*+)["'\]]{0,2}[\x20\t]*+
    (?::[\x20\t]*+[\w.\[\]|]++[\x20\t]++(?==))?         # a type between name and value
    (?::=|=>|=(?![=~>])|:(?![:/=]))""",
    re.VERBOSE,
)
_VALUE = re.compile(
    r"""[\x20\t]*+(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<back>[^`\n]*+)`
    |\$\{?(?P<variable>\w++)\}?
    |(?P<bare>[^\s"'`,;&()\[\]{}<>\#|$=:]++(?:={1,2}(?!\S))?)(?![(\[]))""",
    re.VERBOSE,
)
_JOIN = re.compile(r"\s*+\+\s*+")
_PLACEHOLDER = re.compile(r"[\s<>{}]|\*{3}|x{4}|example|change_?me|your", re.IGNORECASE)


@lru_cache(maxsize=1 << 14)
def _weight(name: str) -> int:
    words = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return sum(NAME_WORDS.get(word.lower(), 0) for word in words)


def _score(weight: int, literal: str) -> float:
    if weight <= 0 or _PLACEHOLDER.search(literal):
        return 0.0
    counts, n = Counter(literal).values(), len(literal)
    bits = -sum(c * math.log2(c / n) for c in counts)
    return weight * min(1.0, bits / 40)


def assigned_literals(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, name and score of every literal that reaches a sensitive name."""
    given, names, literals, uses = {}, [], [], []
    at = 0
    while pair := _PAIR.search(text, at):
        at = pair.end()
        spans, used = [], []
        while value := _VALUE.match(text, at):
            kind, word = value.lastgroup, value[value.lastgroup]
            known = given.get(word.rpartition(".")[2]) if kind in ("variable", "bare") else None
            if known is not None:
                used.append(known)
            elif kind != "variable" and (kind != "bare" or re.search(r"\d", word) and re.search(r"[^\W\d]", word)):
                spans.append(value.span(kind))
            # An unquoted value can itself be the name of the next pair.
            further = _JOIN.match(text, value.end())
            at = further.end() if further else value.start(kind) if kind == "bare" else value.end()
            if not further:
                break
        given[pair["name"].rpartition(".")[2]] = len(names)
        names.append(pair["name"])
        literals.append(spans)
        uses.append(used)
    found, reached = [], list(names)
    for i in reversed(range(len(names))):  # later names hand their weight back to what they use
        for earlier in uses[i]:
            reached[earlier] = max(reached[earlier], reached[i], key=_weight)
        if literals[i] and _weight(reached[i]) > 0:
            score = _score(_weight(reached[i]), "".join(text[a:b] for a, b in literals[i]))
            if score >= LEAST_SCORE:
                found += [(a, b, reached[i], score) for a, b in literals[i]]
    return found


def secrets_in(text: str) -> list[dict]:
    """All secrets of one text by start, then kind."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                name = match[1] if group else None
                found.append((match.start(), order, match.end(), kind, name, None))
    if "=" in text or ":" in text:
        covered = []  # ends of the patterns' spans, the furthest so far
        for span in sorted(found):
            covered.append((span[0], max(span[2], covered[-1][1] if covered else 0)))
        for start, end, name, score in assigned_literals(text):
            before = bisect_right(covered, (start, len(text))) - 1
            if before < 0 or covered[before][1] < end:
                found.append((start, len(PATTERNS), end, LITERAL, name, score))
    fields = ("start", "end", "kind", "name", "score")
    return [dict(zip(fields, (start, *rest))) for start, _, *rest in sorted(found, key=lambda span: span[:3])]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``secrets``: kind, start, end, name and score of each one, by start, then kind.

    ``docs`` has ``text``. Offsets are in code points, the end is exclusive. The
    patterns' kinds are ``assign``, ``access`` and ``hex``; ``literal`` marks what
    only the lexer finds. ``name`` is null where a pattern reads none, ``score`` for
    all patterns. Null and empty texts have an empty list, repeated rows equal
    lists; a column ``secrets`` is replaced.
    """

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>")
    def secrets(texts: pd.Series) -> pd.Series:
        return pd.Series([secrets_in(text or "") for text in texts], dtype=object)

    return with_fields(docs, F.struct(secrets("text").alias("secrets")), ["secrets"])
