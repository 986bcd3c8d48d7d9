"""Main text, spelling variants and ranked search against plain versions, on
small made-up tables with nulls, empty and repeated texts."""

import itertools
import math
import random
import re
from collections import Counter

import pytest

from cardspend.llm.main_text import extract_main_text, main_text, source_side
from cardspend.llm.search import search_documents
from cardspend.llm.spelling import spelling_variants, word_runs

LONG = "A paragraph that goes on for long enough to be taken for part of an article, with a comma and a full stop. "


def test_main_text_of_pages():
    page = (
        "<!DOCTYPE html><title>T</title><script>if (a</p>b) '<p>x'</script><body><header><h1>Site</h1></header><nav><li><a href='/'>Home</a></nav>"
        f"<div class='ad'>{LONG * 5}</div><article><h1>Head&nbsp;line</h1><p>It <b>w</b>as<br>so &lt;b&gt; &eacute;&amp<p>Yes.<!-- no --><form>Name<input></form>"
        f"<div class=comments><p>{LONG}</div></article><aside>{LONG}</aside><footer>&copy; 2020 Site"
    )
    assert main_text(page) == "Head line It was so <b> é& Yes."
    boxes = f"<div><div id='menu'><a>One</a> <a>Two</a></div><div><h2>Title</h2><p>{LONG}</p><p>End.</div><div class='sidebar'>{LONG * 9}</div></div>"
    assert main_text(boxes) == f"Title {LONG}End."
    assert [main_text(x) for x in (None, "", " \n", "<", "<p", "<nav>x</nav>", "a < b &amp; c")] == ["", "", "", "<", "", "", "a < b & c"]
    assert main_text("<article>" + "<p>hi" * 20_000) == " ".join(["hi"] * 20_000)


def test_cut_is_the_cheapest():
    draw = random.Random(5)
    for _ in range(80):
        n = draw.randrange(1, 8)
        votes = [draw.randrange(-9, 10) for _ in range(n)]
        ties = [(a, b, draw.randrange(1, 7)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5]

        def cost(side):
            return sum(abs(v) for v, s in zip(votes, side) if s != (v > 0)) + sum(c for a, b, c in ties if side[a] != side[b])

        assert cost(source_side(votes, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_main_text_table(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, "u", "<article>é🎈</article>", "clash"), (2, None, None, None), (2, None, "", None)]
    found = extract_main_text(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", "é🎈", 2), (2, None, "", 0), (2, None, "", 0)]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    draw = random.Random(6)
    counts = Counter()
    for stem in ("banananas", "aaaaaaaa", "ééééééé", "preposições", "abcdefg"):
        words = {stem}
        for _ in range(25):
            word = draw.choice(sorted(words))
            at = draw.randrange(len(word))
            words.add(word[:at] + draw.choice(["", "a", "é", word[at] * 2]) + word[at + draw.randrange(2) :])
        counts.update({w: draw.choice([1, 2, 3, 25, 300]) for w in words})
    counts["x" * 3000], counts["x" * 3001] = 2, 40
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 3
    kept = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    beside = {w: [v for v in kept if near(w, v)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v), default=None) for w, vs in beside.items()}
    form = {w: v if v and kept[v] >= 10 * kept[w] else None for w, v in best.items()}
    expected = set()
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, kept[w], len(beside[w]), kept.get(form[w])))
    found = spelling_variants(spark.createDataFrame(rows, "word string").repartition(3)).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_word_runs_lower_only_plain_capitals(spark):
    docs = spark.createDataFrame([(1, "ÀB1cD-É xŸ"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, word_runs(docs).collect())) == [(1, "cd"), (1, "x"), (1, "Àb"), (1, "É")]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    words = ["the", "The", "of", "é", "x1", "ñandú", "cat", "dog", "rare", "🎈"]
    weights = [30, 9, 20, 9, 5, 3, 5, 3, 1, 1]
    rows = [" ".join(draw.choices(words, weights, k=draw.choice([1, 4, 9, 40, 400]))) for _ in range(160)]
    rows += [rows[3]] * 15 + [None, "", " -- ", "rare " * 5000, "zebra,the;zebra"]
    return list(enumerate(rows))


def test_search_documents(spark, texts):
    items = [(7, "the rare cat"), (8, "zebra ZEBRA of"), (9, None), (10, "unknown"), (11, "The the the the é 🎈-dog"), (7, "x1 of")]
    docs = {d: Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").lower())) for d, t in texts}
    n = {d: c.total() for d, c in docs.items()}
    number, length = sum(x > 0 for x in n.values()), sum(n.values())
    df = Counter(w for c in docs.values() for w in c)
    expected = []
    for item, text in items:
        score = Counter()
        for w in re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower()):
            weight = math.floor(1000 * math.log((2 * number + 2) / (2 * df[w] + 1)))
            for d, c in docs.items():
                score[d] += weight * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * (25 + 75 * n[d] * number // length)))
        first = sorted((-s, d) for d, s in score.items() if s > 0)[:10]
        expected += [(item, rank, d, -s) for rank, (s, d) in enumerate(first, 1)]
    schema = "doc_id long, text string, m long, n long, item_id string"
    table = spark.createDataFrame([(*r, 1, 2, "c") for r in texts], schema).repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, search_documents(table, wanted).collect())) == sorted(expected)
    assert search_documents(table.limit(0), wanted).count() == search_documents(table, wanted.limit(0)).count() == 0
