"""Each stage of the pipeline on small made-up documents, with null and empty
texts and without the optional column n_chars."""

import random

import corpus_pipeline as pipeline
import pytest

LANGUAGES = {"aa": ["tala", "mori", "senka", "du", "velo"], "bb": ["schrau", "köpft", "wirz", "und", "zwölk"]}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choices(LANGUAGES[lang], k=90)), lang) for i in range(80) for lang in [draw.choice(list(LANGUAGES))]]
    return [(i, t, lang, "web") for i, t, lang in rows]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, texts[5][1][:300])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def run(spark, folder, stage, rows):
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(rows, schema)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return stage(spark, docs, folder)


def test_stages_return_documents(spark, folder, texts):
    none = [(900, None, "aa", "web"), (901, "", None, None)]
    unknown = (902, "ЖЩЪ ыэю фцч " * 40, None, "web")
    kept = run(spark, folder, pipeline.known_languages, [*texts, *none, unknown])
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in texts}
    copy = (903, texts[3][1] + " end", "aa", "web")
    kept = run(spark, folder, pipeline.one_of_each, [*texts, *none, copy])
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in texts} | {900, 901}
    shared = (904, "é start " + texts[3][1][:200] + " stop", "aa", "web")
    cut = run(spark, folder, pipeline.first_passages, [*texts, *none, shared])
    found = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == ["doc_id", "text", "lang", "source"] and len(found) == len(texts) + 3
    assert found[900] is None and found[901] == "" and found[904].startswith("é start") and len(found[904]) < 40
    kept = run(spark, folder, pipeline.no_benchmark, [*texts, *none])
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in texts if r[0] != 5} | {900, 901}


def test_last_stage_packs_all_documents(spark, folder, texts):
    packed = run(spark, folder, pipeline.sequences, [*texts, (900, None, "aa", "web")]).collect()
    assert {r.doc_id for r in packed} == {r[0] for r in texts} | {900}
    used = {}
    for r in packed:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 2048
