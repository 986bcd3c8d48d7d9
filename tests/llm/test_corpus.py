"""Corpus operators against plain versions of the same, on small made-up tables
with nulls, empty and repeated texts and columns whose names clash."""

import base64
import hashlib
import math
import random
import zlib
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardspend.llm.blocks import bucket_edges, in_blocks
from cardspend.llm.decontamination import ItemIndex, find_leaks
from cardspend.llm.language_id import fit_languages, identify_language
from cardspend.llm.lm import TextKinds, group_shares, groups_together, id_counts, last_max, score_texts, text_ids, together
from cardspend.llm.merging import merge_prefix_coded, merge_runs
from cardspend.llm.neighbours import build_index, search_index, usable_vectors
from cardspend.llm.ngram_join import near_duplicates
from cardspend.llm.packing import pack_documents, plan
from cardspend.llm.quality import fit_quality, score_quality
from cardspend.llm.repeats import anchors, remove_repeats
from cardspend.llm.shards import shard_documents
from cardspend.llm.tokens import tokenizer_path
from cardspend.llm.warc import archive_pages
from cardspend.llm.words import utf8, words_of

WORDS = [a + b for a in ("ra", "mo", "ti", "lu", "é") for b in ("n", "ba", "s,", "X", "ß.")]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, k=draw.choice((3, 40, 90)))) for _ in range(60)]
    texts += [texts[7], texts[7], texts[9] + " end", "intro " + texts[11][:150] + " outro"]
    texts += [None, "", " \n", "one", "x" * 30_000, " ".join(WORDS * 400)]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    extra = "doc_id long, text string, id int, block string, size string, component string, vector string"
    return spark.createDataFrame([(*r, None, None, "s", "c", None) for r in rows], extra).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def words(text):
    return (text or "").encode().lower().split()


def test_passages_that_a_third_of_all_documents_share(spark):
    draw = random.Random(3)
    passage, other = ("".join(draw.choices("abcdefgh ", k=k)) for k in (90, 60))
    texts = []
    for i in range(900):
        text = "".join(draw.choices("xyzuvw é", k=draw.randrange(5, 120)))
        if i % 3 == 0:
            text += passage + "".join(draw.choices("xyzuvw ", k=draw.randrange(60)))
        if i % 7 == 0:
            text += other[draw.randrange(9) :] + "z" + passage[draw.randrange(30) : draw.randrange(60, 90)]
        texts.append(texts[i // 2] if i % 50 == 1 else text)
    rows = list(enumerate([*texts, passage * 3, passage[:50], passage[:49]]))
    first, expected = {}, {}
    for i, text in rows:
        raw = text.encode()
        starts = [first.setdefault(raw[k : k + 50], i) < i for k in range(len(raw) - 49)]
        expected[i] = bytes(c for k, c in enumerate(raw) if not any(starts[max(0, k - 49) : k + 1]))
    draw.shuffle(rows)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_near_duplicates(docs, none, rows):
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(none).count() == 0


def test_repeats(docs, none, rows):
    known, wanted = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        own = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {b for k, s in enumerate(own) if s in known for b in range(k, k + 50)}
        wanted[i] = (len(gone), bytes(c for k, c in enumerate(raw) if k not in gone))
        known.update(own)
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeats(docs).collect()} == wanted
    assert all(bytes(r.kept).decode() is not None for r in remove_repeats(docs, characters=True).collect())
    assert remove_repeats(none).count() == 0


def test_repeats_fill_all_buckets_alike():
    text = "".join(random.Random(2).choices("abcdefgh ", k=200_000))
    _, _, codes, _ = anchors(*utf8(pa.array([text])))
    sizes = np.bincount(np.searchsorted(bucket_edges(20), codes, "right") - 1, minlength=20)
    assert sizes.max() < 1.5 * sizes.mean()


def test_merging():
    draw = random.Random(2)
    runs = [sorted(bytes(draw.choices(b"ab", k=8)) for _ in range(n)) for n in (1, 9, 30, 4, 17)]
    assert [x for x, _ in merge_runs([iter(r) for r in runs])] == sorted(x for r in runs for x in r)
    assert list(merge_runs([])) == []
    def same(a, b):
        return next((i for i in range(8) if a[i] != b[i]), 8)

    order, shared = merge_prefix_coded(runs, [[0, *map(same, r, r[1:])] for r in runs], 8)
    heads = [iter(r) for r in runs]
    merged = [next(heads[run]) for run in order]
    assert merged == sorted(merged)
    assert shared == [0, *map(same, merged, merged[1:])]


def test_packing(docs, none, rows):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, wanted = Tokenizer.from_file(path), {}
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], "<u4")
            wanted[i, k] = (start, len(part), zlib.crc32(part.tobytes()))
    found = pack_documents(docs, path).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == wanted
    ends = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert pack_documents(none, path).count() == 0
    counts = np.bincount([60, 40, 70, 30, 50, 50, 99, 1], minlength=101)
    assert len(set(plan(counts)["sequence"])) == 4


def test_scores(docs, none, rows):
    path, training = tokenizer_path("byte_bpe_50k.tiktoken"), F.col("doc_id") % 2 == 0
    tokens = {i: [*words(text), 0] for i, text in rows}
    counts = Counter(w for i, own in tokens.items() if i % 2 == 0 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(docs, training, path).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert -math.inf < r.score < 0
    assert score_texts(none, training, path).count() == 0


@pytest.mark.parametrize("width", [1, 9, 32])
def test_maximum_over_the_last_axis(width):
    x = np.random.default_rng(1).normal(size=(5, 4, width))
    assert last_max(x).tolist() == x.max(axis=2, keepdims=True).tolist()


def test_ids_count_in_all_training_texts(spark):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    texts = pa.array(["the stone moves", "der Stein rollt", "the river", "the stone", "left out"])
    rows = [(i, t, i < 4) for i, t in enumerate(texts.to_pylist())]
    blocks, _ = in_blocks(spark.createDataFrame(rows, "id long, text string, training boolean").repartition(2))
    # The kinds start from one text; ids of all training texts count.
    counts = id_counts(blocks, TextKinds.fit(words_of(*utf8(texts[:1])), path, 50_300))
    ids, _ = text_ids(words_of(*utf8(texts[:4])), path)
    assert counts.sum(axis=0).tolist() == np.bincount(ids, minlength=50_300).tolist()


def test_kinds_come_from_all_training_texts(spark):
    texts = [f"word{i} word{i % 7} the" for i in range(1_200)]
    rows = [(i, t, i % 6 > 0) for i, t in enumerate(texts)]
    blocks, _ = in_blocks(spark.createDataFrame(rows, "id long, text string, training boolean").repartition(3))
    own = words_of(*utf8(pa.array([t for _, t, training in rows if training])))
    assert groups_together(blocks) == pytest.approx(together(group_shares(own)))


def test_languages_and_quality(spark, docs, none):
    marked = docs.withColumn("lang", F.when(F.length("text") > 100, "aa"))
    other = spark.createDataFrame([(1000 + i, "wok kopy quiz vex " * 9, "bb") for i in range(40)], "doc_id long, text string, lang string")
    both = marked.select("doc_id", "text", "lang").unionAll(other)
    models = fit_languages(both)
    found = {r.doc_id: r for r in identify_language(both, models).collect()}
    assert {found[1000 + i].lang_pred for i in range(40)} == {"bb"}
    assert found[1].lang_pred == "aa"
    empty = found[64 * 3 + 1]
    assert (empty.lang_pred, empty.score, empty.rejected) == ("und", 0, True)
    assert {r.lang_pred for r in identify_language(both, fit_languages(both.limit(0))).collect()} == {"und"}

    labels = both.select("doc_id", (F.coalesce("lang", F.lit("aa")) == "aa").cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in score_quality(both, fit_quality(both, labels)).collect()}
    assert all(0 <= x <= 1 for x in scores.values())
    assert scores[1000] < scores[4]
    assert {r.score for r in score_quality(both, fit_quality(both, labels.limit(0))).collect()} == {0.5}
    assert score_quality(none, 0.5).count() == 0


def test_long_texts_of_one_language_do_not_widen_the_limits(spark):
    draw = random.Random(8)

    def text(letters, n):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))

    rows = [(i, text("abc", 30), "aa") for i in range(60)] + [(100 + i, text("defghijklmnop", 8000), "bb") for i in range(20)]
    models = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, text("abc", 25)), (2, text("defghijklmnop", 25)), (3, text("qrstuvwxyz", 25)), (4, text("abc", 4) + " 7f3e9k2x8q5w1z6r4t0y")]
    found = identify_language(spark.createDataFrame(new, "doc_id long, text string"), models).collect()
    assert {r.doc_id: r.rejected for r in found} == {1: False, 2: False, 3: True, 4: False}


def test_leaks(spark, docs, none):
    item = "What moves a Small stone over the wide river when nobody looks at it for a while?"
    near = item.replace("while", "moment").upper()
    texts = [(1, f"Before it. {item} After it."), (2, f"So: {near} Yes."), (3, item[:40]), (4, None), (5, "")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string").unionByName(docs.select("doc_id", "text").where("doc_id > 5")), spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"))
    # In the second text the item's last word is another: as many shingles match one word earlier.
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found.collect()) == [(1, 7, 2), (2, 7, 0)]
    assert find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leaks_in_shortened_copies(spark):
    item = [f"word{i}" for i in range(59)]
    texts = {1: item[:-1], 2: item[1:], 3: item[4:-3], 4: item[:40], 5: ["so", *item[:-2]]}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = find_leaks(table, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    # Of the item's 55 shingles, these texts have 54, 54, 48 and 53, and the last has one more.
    assert {r.doc_id: (r.first_word, r.n_words, round(r.similarity, 6)) for r in found} == {
        1: (0, 58, round(54 / 55, 6)), 2: (0, 58, round(54 / 55, 6)), 3: (0, 52, round(48 / 55, 6)), 5: (1, 57, round(53 / 55, 6))}


def test_leaks_down_to_the_least_similarity():
    draw = random.Random(6)
    items = [(i, " ".join(f"w{draw.randrange(10**6)}" for _ in range(31))) for i in range(1500)]
    # Three other words at the end: 24 of 30 different shingles are shared, exactly 0.8.
    texts = [" ".join(["x", *text.split()[:28], "y", "y", "y"]) for _, text in items]
    found = list(ItemIndex(items).prepare().find(*utf8(pa.array(texts))))
    assert [(row, item) for row, item, *_ in found] == [(i, i) for i in range(1500)]


def test_shards(docs, none, rows):
    found = shard_documents(docs, 5).collect()
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]
    text = dict(rows)
    assert all(r.text_crc32 == zlib.crc32((text[r.doc_id] or "").encode()) for r in found)
    assert len({r.shard for r in found if text[r.doc_id] == text[22]}) == 1
    assert shard_documents(none, 5).count() == 0


def test_archives(spark):
    pages = [(1, "http://b.org/x", "<p>\r\n\r\nWARC/1.1"), (2, "https://www.a.org/", None), (3, None, ""), (4, "http://[bad", "é"), (5, "http://b.org/x", "é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in archive_pages(table).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in found.items()} == {
        1: (15, "response", None), 2: (0, "response", None), 3: (0, "revisit", 2), 4: (2, "response", None), 5: (2, "revisit", 4)}
    order = sorted(found.values(), key=lambda r: (r.history_range, r.history_place))
    assert [(r.url_key, r.page_id) for r in order] == sorted((r.url_key, r.page_id) for r in order)
    assert archive_pages(table.limit(0)).count() == 0


def test_archives_keep_times_and_digests(spark):
    """One address captured several times, a very long page and columns whose
    names clash, in a session that isn't in UTC."""
    pages = {i: ("https://www.a.example/x#top", 1_700_000_000 - 3600 * i, ["é", "long " * 300_000, ""][i % 3]) for i in range(1, 8)}
    schema = "page_id long, url string, seconds long, html string, refers_to string, digest string, payload string"
    table = spark.createDataFrame([(i, *p, "r", "d", "p") for i, p in pages.items()], schema).withColumn("captured_at", F.timestamp_seconds("seconds"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        found = sorted(archive_pages(table).collect(), key=lambda r: (r.history_range, r.history_place))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.page_id for r in found] == sorted(pages, reverse=True)
    for r in found:
        _, seconds, html = pages[r.page_id]
        assert r.captured_at == datetime.fromtimestamp(seconds, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode() and r.payload_bytes == len(html.encode())


def test_neighbours(spark):
    points = np.random.default_rng(1).normal(size=(900, 12))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000 + i, points[0].tolist()) for i in range(30)]
    rows += [(3000, None), (3001, [0.0] * 12), (3002, [math.nan] * 12), (3003, [None] + [1.0] * 11)]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert vectors.count() == 930
    found = search_index(build_index(vectors, 11, shard_rows=300), vectors.where("vec_id % 50 = 0"), 10).collect()
    ids, every = np.array([i for i, _ in rows[:930]]), np.array([p for _, p in rows[:930]])
    hits = 0
    for query in {r.query_id for r in found}:
        apart = np.sqrt(((every - every[ids == query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, apart)) if ids[i] != query][:10]
        hits += len({r.vec_id for r in found if r.query_id == query} & set(ids[best].tolist()))
    assert hits >= 0.9 * len(found)
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(2000, 2010))
