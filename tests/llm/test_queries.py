"""The corpus queries and the pipeline over a small folder of tables. All texts are made up."""

import hashlib
import random
import zlib

import pytest


import corpus_pipeline
from centwise.llm import queries
from centwise.llm.fuzzy_lines import drop_similar_lines
from centwise.session import fresh_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ["".join(random.Random(i).choices("bcdfgaeiou", k=3 + i % 6)) for i in range(500)]
SOURCES = ["web", "books", None, "code", "news"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n)).capitalize() + "."


def junk(seed, n):
    return " ".join(random.Random(seed).choices(["$$$", "CLICK!!!", "1234567", "###", "WIN!!!"], k=n))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    made = {i: prose(i, 60 + i % 40) for i in range(90)} | {i: junk(i, 50) for i in range(90, 120)}
    made[50] = made[3] + " Once more."  # nearly the same as another
    made[51] = prose(51, 20) + "\n" + prose("item", 15) + "\n" + prose(52, 20)  # holds a benchmark item
    return made


@pytest.fixture(scope="module")
def folder(spark, texts):
    root = fresh_folder(spark, "tables")
    rows = [(i, text, "xx", SOURCES[i % 5], len(text)) for i, text in texts.items()]
    save(spark, root, "documents", rows, DOCS)
    save(spark, root, "benchmark", [("b", prose("item", 15)), ("a", prose("item", 15)), ("c", prose("other", 15))], "item_id string, text string")
    save(spark, root, "labels", [(i, int(i < 90), 0) for i in texts], "doc_id bigint, quality int, toxic int")
    return root


def save(spark, root, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_shards_follow_the_law_of_even_rows(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    assert {r.law for r in rows} == {"rows"} and {r.grown_shard for r in rows} == {None}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id].encode())) for r in rows)
    assert sorted((r.shard, r.slot) for r in rows) == [(shard, slot) for shard in range(40) for slot in range(3)]


def test_benchmark_items_are_listed_in_order(spark, folder):
    rows = {r.doc_id: r for r in queries.benchmark_hits(spark, folder).collect()}
    assert [i for i, r in rows.items() if r.contaminated] == [51]
    assert (rows[51].n_items, rows[51].n_hit, rows[51].items_sha256) == (2, 15, sha("a,b"))
    assert (rows[0].n_items, rows[0].items_sha256) == (0, sha(""))


def test_source_weights_repeat_in_name_order_with_null_last(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = queries.source_weights(docs).collect()
    average = {r.source: round((r.start_weight + r.end_weight) / 2, 9) for r in rows}
    assert average == {"books": 1, "code": 2, "news": 3, "web": 1, None: 2}


def test_held_out_labels_teach_nothing(spark, folder, texts):
    def scored(root):
        return {r.doc_id: r for r in queries.document_quality(spark, root).collect()}

    rows = scored(folder)
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {i for i, r in rows.items() if r.held_out} == held_out
    assert all(r.predicted == int(r.score >= 0.3) for r in rows.values())
    assert all(rows[i].predicted == int(i < 90) for i in held_out)
    other = fresh_folder(spark, "tables")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    save(spark, other, "labels", [(i, int((i < 90) != (i in held_out)), 0) for i in texts], "doc_id bigint, quality int, toxic int")
    assert {i: r.score for i, r in scored(other).items()} == {i: r.score for i, r in rows.items()}


def test_text_that_repeats_nothing_is_kept_whole(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.unrepeated_text(spark, folder).collect()}
    assert (rows[3].n_removed, rows[3].kept_sha256) == (0, sha(texts[3]))
    assert rows[50].n_spans == 1 and rows[50].n_removed >= len(texts[3]) - 1


def test_filtering_stages_drop_their_documents_and_no_others(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), set(range(90))
    stages = dict(corpus_pipeline.STAGES)
    for name, gone in (("quality", set()), ("near_duplicates", {50}), ("decontamination", {51})):
        docs, left = stages[name](spark, docs, folder).checkpoint(), left - gone
        assert {r.doc_id for r in docs.collect()} == left


def test_pipeline_shards_clean_documents(spark, folder, texts):
    """The mix takes documents several times or not at all, to give each source its share."""
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} < set(range(90)) - {50, 51} and {r.source for r in rows} == set(SOURCES)
    assert {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"} <= set(rows[0].asDict())
    assert all(r.text == texts[r.doc_id] for r in rows)
    empty = fresh_folder(spark, "tables")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    line = "an invented line that is long enough for one changed letter near its end to leave most shingles alike, yes"
    near = line[:-4] + "." + line[-4:]
    rows = [(1, f"first\n{line}", 0), (1, f"{near}\nsecond", 0), (None, near, 0), (2, None, 0)]
    found = drop_similar_lines(spark.createDataFrame(rows, "doc_id bigint, text string, N_LINES int"))
    assert found.columns == ["doc_id", "text", "n_lines", "n_removed"]
    kept = {(r.doc_id, r.text) for r in found.collect()}
    assert {(None, near), (2, None)} < kept
    assert kept - {(None, near), (2, None)} in ({(1, f"first\n{line}"), (1, "second")}, {(1, "first"), (1, f"{near}\nsecond")})
    long = "\n".join(prose(i, 12) for i in range(20_000))
    many = spark.createDataFrame([(1, long), (2, long)], "doc_id bigint, text string")
    assert {r.doc_id: len(r.text) for r in drop_similar_lines(many).collect()}[1] > len(long) // 2
