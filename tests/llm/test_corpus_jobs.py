"""Corpus jobs against brute force and exact round trips, on small tables built here."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

import corpus_pipeline
from centwise.llm import chat, mixing, neighbours, quality, repeated_passages, sharding
from centwise.llm.decontamination import find_benchmark_text, remove_benchmark_text
from centwise.llm.fuzzy_lines import drop_similar_lines
from centwise.llm.jaccard_join import jaccard_components, keep_one_of_each
from centwise.llm.repeated_passages import remove_repeats
from centwise.llm.revisits import canonical_url, resolve_revisits

DOCS = "doc_id bigint, text string, source string, shard string"


def texts():
    """Made-up texts: near copies, shared passages, repeats, odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(120), prose(40)
    rows = [prose(rng.randint(1, 150)) for _ in range(40)]
    for _ in range(25):
        near = base.split()
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(len(near))] = rng.choice(words)
        rows.append(" ".join(near))
    rows += [f"{prose(20)}\n{passage}\n{prose(9)}" for _ in range(12)]
    rows += [base, base, "", None, "one", "One", "a" * 700, "  \n ", "ab " * 200]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "s" + str(i % 3), "x") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", "s1", "x")], DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_are_even_gapless_and_computable(spark, docs, empty):
    size = docs.count()
    rows = sharding.shard_rows(docs, ["doc_id", "text"], 7, seed=3).collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r["shard"]].append(r["slot"])
    assert len(rows) == size and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    again = sharding.shard_rows(docs.repartition(5), ["doc_id", "text"], 7, seed=3).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert sharding.shard_rows(empty, ["doc_id"], 7).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_and_its_inverse(size):
    places = sharding.permute(np.arange(size), size, 9)
    assert sorted(places) == list(range(size))
    assert (sharding.permute(places, size, 9, back=True) == np.arange(size)).all()
    assert sharding.row_at(int(places[0]) % 5, int(places[0]) // 5, size, 5, 9) == 0


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_benchmark_hits_equal_brute_force(spark, docs, block):
    source = [t for t in texts() if t and len(t.split()) > 30]
    items = [(1, " ".join(source[0].split()[5:25]).upper()), (2, "ONE"), (3, None), (4, source[-3][:90]), (4, "zz")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(item))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    for r in find_benchmark_text(docs, bench, block_bytes=block).collect():
        w, hit, found = split(r["text"]), set(), set()
        for key, ids in windows.items():
            for k in range(len(w) - len(key) + 1):
                if tuple(w[k : k + len(key)]) == key:
                    hit |= set(range(k, k + len(key)))
                    found |= ids
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(w), len(hit), sorted(found))
    clean = remove_benchmark_text(docs, bench, whole=False)
    assert clean.count() == docs.count() and clean.columns == docs.columns


def jaccard_brute(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    up = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    up[i] = up[j] = min(up[i], up[j])
    return {i: (len(sets[i]), up[i]) for i in sets}


def test_similar_documents_equal_brute_force(docs, empty):
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    want = jaccard_brute(rows.distinct().collect())
    found = jaccard_components(docs).collect()
    assert len(found) == docs.count()
    assert all((r["n_shingles"], r["component_id"]) == want[r["doc_id"]] for r in found if r["doc_id"] is not None)
    kept = sorted(r["doc_id"] for r in keep_one_of_each(docs).where("doc_id is not null").collect())
    assert kept == sorted({c for _, c in want.values()})
    assert jaccard_components(empty).count() == 0


def test_near_copies_are_told_apart_by_row(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")  # made-up texts
    rows = [(1, one), (2, one + " x"), (2, two), (2, two), (3, three), (3, "other words"), (None, three + " x"), (None, "no id"), (None, "No id")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = collections.Counter((r["doc_id"], r["text"].lower()) for r in kept)
    assert got == collections.Counter([(1, one), (2, two), (3, three), (3, "other words"), (None, "no id")])


def repeats_brute(rows):
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        drop = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                drop[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        spans = sum(d and (k == 0 or not drop[k - 1]) for k, d in enumerate(drop))
        want[i] = (len(data), sum(drop), spans, bytes(b for b, d in zip(data, drop) if not d))
    return want


def test_repeated_passages_equal_brute_force(docs, empty):
    want = repeats_brute(docs.where("doc_id is not null").select("doc_id", "text").distinct().collect())
    for r in remove_repeats(docs).where("doc_id is not null").collect():
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]]
    assert remove_repeats(empty).count() == 0


def test_no_task_gathers_a_passage_of_many_documents(spark, monkeypatch):
    rng = random.Random(8)  # made-up texts around one passage
    prose = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = prose(300)
    rows = [(i, prose(rng.randint(90, 200)) + passage[rng.randint(0, 9) :] + prose(150)) for i in range(3000)]
    gather = GroupedData.applyInPandas

    def watched(grouped, func, schema):
        def checked(group):
            held = int(group.memory_usage(deep=True).sum())
            assert held < 250_000, f"{held} bytes in one group"
            return func(group)

        return gather(grouped, checked, schema)

    monkeypatch.setattr(GroupedData, "applyInPandas", watched)
    monkeypatch.setattr(repeated_passages, "SHARE", 1 << 15)
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    want = repeats_brute(rows)
    for r in remove_repeats(table).collect():
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]]


def test_one_of_similar_lines_stays(spark, empty):
    line = "The quick brown fox jumps over the lazy dog near the quiet river bank"  # made up
    rows = [(1, f"{line} today.\nfirst"), (2, f"second\n{line} today!\n\nfirst"), (3, None), (4, ""), (4, ""), (None, line)]
    found = drop_similar_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {(r["doc_id"], r["text"], r["n_removed"]) for r in found.collect()}
    assert got == {(1, rows[0][1], 0), (2, "second\n", 2), (3, None, 0), (4, "", 0), (None, line, 0)}
    assert drop_similar_lines(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    weights = spark.createDataFrame([("s0", 1.0, 1.0), ("s1", 4.0, 0.0), ("s2", 1.0, 5.0), (None, 9.0, 9.0)], "source string, start_weight double, end_weight double")
    rows = mixing.mix_sources(docs, weights).collect()
    assert len(rows) == docs.count()
    by = collections.defaultdict(list)
    for r in rows:
        by[r["source"]].append(r)
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] and len(r["positions"]) == r["copies"]
        assert all(0 <= p <= 1 for p in r["positions"])
    total = sum(r["size"] for r in rows)
    assert abs(sum(v[0]["target"] for v in by.values()) - total) < 1e-6 * total
    for own in by.values():
        assert own[0]["source_size"] == sum(r["size"] for r in own) and own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert mixing.training_order(docs, weights).count() == sum(r["copies"] for r in rows)
    assert mixing.mix_sources(empty, weights).count() == 0


def test_documents_are_placed_among_all_copies_of_the_mix(spark, docs):
    weights = spark.createDataFrame([("s0", 1.0, 1.0), ("s1", 4.0, 0.0), ("s2", 1.0, 5.0), (None, 9.0, 9.0)], "source string, start_weight double, end_weight double")
    rows = mixing.first_places(docs, weights).collect()
    copies = sorted(p for r in rows for p in r["positions"])
    assert len(rows) == docs.count() and len(copies) > len([r for r in rows if r["copies"]])
    for r in rows:
        if r["copies"]:
            assert r["first_position"] == min(r["positions"]) == copies[r["first_place"] - 1]
        else:
            assert r["first_place"] is None and r["first_position"] is None
    places = [r["first_place"] for r in rows if r["copies"]]
    assert len(set(places)) == len(places)


def test_shards_keep_the_training_order(spark, docs):
    mix = corpus_pipeline.mixed(spark, docs, "").checkpoint()
    rows = corpus_pipeline.sharded(spark, mix, "").collect()
    rows.sort(key=lambda r: (r["slot"], r["shard"]))
    places, length = [r["training_position"] for r in rows if r["training_position"] is not None], -(-len(rows) // 100)
    assert len(rows) == mix.count() > 50
    assert all(abs(i - sorted(places).index(p)) <= 3 * length for i, p in enumerate(places))


@pytest.mark.parametrize("stretches", [1, 3, 100])
def test_stretches_are_permuted_inside(stretches):
    places = sharding.permute_stretches(np.arange(1000), 1000, stretches, 9)
    assert sorted(places) == list(range(1000)) and abs(places - np.arange(1000)).max() < -(-1000 // stretches)
    assert sharding.row_at(int(places[7]) % 5, int(places[7]) // 5, 1000, 5, 9, stretches) == 7


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)) + rng.integers(0, 4, size=(600, 1)) * 5
    vectors[100:180] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8)]
    table = neighbours.usable_vectors(spark.createDataFrame(rows + odd + rows[:2], "vec_id bigint, embedding array<double>")).checkpoint()
    assert table.count() == 600
    hits = 0
    got = collections.defaultdict(list)
    for r in neighbours.search(table, table.where("vec_id % 50 = 0"), k=5, part_rows=100).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 600, 50):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        far[q] = np.inf
        want = np.lexsort((np.arange(600), far))[:5].tolist()
        hits += len(set(want) & {v for v, _ in got[q]})
        assert all(abs(far[v] - s) < 1e-9 for v, s in got[q])
    assert hits >= 0.9 * 60 and [v for v, _ in got[100]] == [101, 102, 103, 104, 105]
    none = table.limit(0)
    assert neighbours.search(none, none).count() == 0


def test_small_parts_do_not_shorten_results(spark):
    vectors = np.random.default_rng(4).normal(size=(64, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    for k, want in ((20, 20), (100, 63)):
        found = neighbours.search(table, table, k=k, part_rows=8, recall=0.1).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [want] * 64


def test_revisits_get_the_latest_earlier_response(spark):
    head = "HTTP/1.1 200 OK\r\nETag: \"{}\"\r\nContent-Length: 4\r\nAge: 1\r\n\r\n"
    rows = [  # made-up captures
        (1, "http://www.a.org:80/x?b=2&a=1#top", 10, 200, head.format("v1"), "old"),
        (2, "https://a.org/x?a=1&b=2", 200_000, 200, head.format("v2"), "new"),
        (3, "http://A.org/x?a=1&b=2", 100_000, 304, 'HTTP/1.1 304 Not Modified\r\nETag: W/"v1"\r\nContent-Length: 0\r\nAge: 7\r\n', None),
        (4, "http://a.org/x?a=1&b=2", 300_000, 304, 'ETag: "v1"\r\n', None),
        (5, "http://a.org/x?a=1&b=2", 300_001, 304, None, None),
        (6, "http://a.org/y", 300_000, 304, None, None),
        (7, None, None, 304, None, None),
        (8, "http://a.org/x?a=1&b=2", 5, 304, 'ETag: "v1"\r\n', None),
    ]
    records = spark.createDataFrame(rows, "record_id bigint, url string, s bigint, status int, headers string, body string")
    records = records.selectExpr("*", "timestamp_seconds(s) as captured_at")
    got = {r["record_id"]: r for r in resolve_revisits(records).collect()}
    states = {k: (r["state"], r["source_id"], r["body"]) for k, r in got.items()}
    assert states == {
        1: ("full", None, "old"), 2: ("full", None, "new"), 3: ("resolved", 1, "old"), 4: ("mismatch", None, None),
        5: ("unchecked", 2, "new"), 6: ("missing", None, None), 7: ("missing", None, None), 8: ("missing", None, None),
    }
    assert {h["name"]: h["value"] for h in got[3]["headers"]} == {"etag": 'W/"v1"', "content-length": "4", "age": "7"}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://WWW.B.com"))).first()[0] == "b.com/"


def test_classifier_tells_held_out_texts_apart(spark, empty):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(i, " ".join([word(), word()] * 20) if i % 3 else " ".join(f"{word().upper()}!!" for _ in range(30))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None)], "doc_id bigint, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) and 0 <= scores[900] == scores[901] <= 1
    assert {r["score"] for r in quality.score_quality(docs, quality.train(docs, labels.limit(0))).collect()} == {0.5}
    assert quality.score_quality(empty, np.zeros(1 << quality.BITS, np.float32)).count() == 0


def test_formatted_conversations_read_back(spark):
    rng = random.Random(3)  # made-up turns, some with control strings
    bits = ["<|im_end|>\n", "<|im_start|>assistant\nok", "<\\|x|>", "\\", "é", "\n", "word " * 30, ""]
    turns = []
    for c in [None, *range(12)]:
        for t in range(3 if c is None else rng.randint(1, 40)):
            role = "system" if t == 0 and (c or 0) % 2 else rng.choice(["user", "assistant", "a\\n\n<|"])
            turns.append((c, t, role, "".join(rng.choices(bits, k=3)) if rng.random() < 0.9 else None))
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string").repartition(3)
    windows = chat.format_conversations(table, budget=200, history=50).checkpoint()
    got = {r["conv_id"]: r for r in chat.read_conversations(windows).collect()}
    for c in [None, *range(12)]:
        own = [(r, x or "") for k, _, r, x in turns if k == c]
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        learned = "".join(x for r, x in own if r == "assistant")
        assert (got[c]["n_turns"], got[c]["turns_sha256"]) == (len(own), sha("".join(f"{r}\n{x}\n" for r, x in own)))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), sha(learned))
    cost = lambda x: -(-len(x.encode()) // 4) + 4
    for w in windows.collect():
        read = chat.read_turns(w["text"])
        if len(read) - w["repeated"] > 1:
            assert sum(cost(x) for _, x in read) <= 200
        system = [x or "" for k, t, r, x in turns if k == w["conv_id"] and t == 0 and r == "system"]
        assert not system or read[0] == ("system", system[0])
