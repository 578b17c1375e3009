"""The corpus pipeline over small tables with odd rows and one case for every stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

random.seed(11)
WORDS = [a + b for a in ("sun", "moon", "tree", "river", "stone", "bird") for b in "abcdefghijklmnop"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, __id string"


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


CLEAN = {i: prose(80) for i in range(100, 160)}
ITEM, LINE = prose(40), prose(12)
# Texts made up for the test.
TEXTS = CLEAN | {
    1: None,
    2: f"{prose(40)} rotten fool {prose(40)}",
    3: f"{prose(60)}\n{LINE}",
    4: f"{prose(60)}\n{LINE}",
    5: CLEAN[100],
    6: f"{prose(30)} {ITEM} {prose(30)}",
    7: prose(40_000),
}


@pytest.fixture
def folder(spark, tmp_path):
    def build(texts):
        docs = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "x", "y") for i, t in texts.items()]
        toxic = {i: prose(60) + " rotten fool" for i in range(200, 230)} if texts else {}
        docs += [(i, t, None, "s1", None, None, None) for i, t in toxic.items()]
        spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        labels = [(i, 0, int(i in toxic)) for i in [*range(101, 150), *toxic]]
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        items = [(1, ITEM), (2, None), (3, "")]
        spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return build


def test_each_stage_takes_its_case_and_leaves_the_rest(spark, folder):
    mix = corpus_pipeline.run(spark, folder(TEXTS))
    rows = {r.doc_id: r for r in mix.collect()}
    # 2 is toxic, 6 holds a test item, and of equal texts one stays.
    assert {2, 6}.isdisjoint(rows) and not set(range(200, 230)) & set(rows)
    assert {3, 4, 7} | set(range(101, 160)) <= set(rows)
    assert LINE in rows[3].text and LINE not in rows[4].text
    assert rows[7].text == TEXTS[7] and rows[7].size == 40_000
    assert all(0 <= r.taken <= 2 * r.size for r in rows.values())


def test_an_empty_corpus_stays_empty(spark, folder):
    assert corpus_pipeline.run(spark, folder({})).count() == 0


def test_stages_keep_the_columns_and_repeated_rows(spark, folder):
    path = folder({i: TEXTS[i] for i in (1, 3, 101, 102)})
    docs = spark.read.parquet(f"{path}/documents.parquet").where("doc_id < 200")
    docs = docs.union(docs).union(docs.where("doc_id = 101").withColumn("text", F.lit("")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, path).columns == docs.columns
    assert corpus_pipeline.mix(spark, docs, path).count() == docs.count()


def test_the_mix_of_rows_that_share_an_id_fits_each_text(spark, folder):
    path = folder({})
    docs = spark.createDataFrame([(i % 3, prose(i), f"s{i % 2}") for i in range(40)], "doc_id bigint, text string, source string")
    rows = corpus_pipeline.mix(spark, docs, path).collect()
    assert all(r.size == len(r.text.split()) for r in rows) and len(rows) == 40
    assert all(r.taken == sum((run.stop - run.start) * run.times for run in r.runs) for r in rows)
    assert all(run.stop <= r.size for r in rows for run in r.runs)
