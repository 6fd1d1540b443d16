"""The corpus pipeline stage by stage on made-up documents whose column names clash with those the operators add."""

import random

import pytest

import corpus_pipeline
from stagedoor.llm import queries

SCHEMA = "doc_id long, text string, lang string, class_id long, row_number string, n_links long, is_first string, _row long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Prose in two languages with a copy, a made-up insult in some texts and made-up tokens in others."""
    draw, rows = random.Random(1), []
    syllables = {"en": "the ing on er ly and th ea".split(), "fr": "que eau ou ment le tion re".split()}
    for i in range(240):
        lang = "fr" if i % 3 == 0 else "en"
        text = " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(40)) + "."
        text += " You zorgling." if i % 5 == 0 else f" token={draw.getrandbits(128):032x}" if i % 5 == 1 else ""
        rows.append((i, text, lang, 77, "mine", i, "no", 5))
    rows += [(1000, rows[2][1], "en", 78, None, None, None, None), (1001, None, None, 1, "x", 1, "x", 1)]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return str(root)


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == given.columns
        kept[name] = docs.collect()
        docs = spark.createDataFrame(kept[name], given.schema)
    toxic = set(range(0, 240, 5))
    assert {row.doc_id for row in kept["toxicity"]} == {*range(240), 1000, 1001} - toxic
    assert {row.doc_id for row in kept["near duplicates"]} == {*range(240), 1001} - toxic
    assert all(tuple(row)[3:] == (77, "mine", row.doc_id, "no", 5) for row in kept["near duplicates"] if row.doc_id < 240)
    assert not any("token=" in (row.text or "") for row in kept["secrets"]) and len(kept["secrets"]) == len(kept["near duplicates"])
    assert {row.doc_id for row in kept["mixing"]} == {row.doc_id for row in kept["secrets"]}


def test_the_whole_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    used = packed.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "tokens")
    assert used.filter(f"tokens > {queries.SEQUENCE_TOKENS}").isEmpty()
    assert packed.select("doc_id").distinct().count() == 241 - 48
