"""Matching, timelines and similar names against plain versions of the same
(all cards, merchants and amounts below are made up for the test)."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from cardspend.operators.affinity import merchant_affinity, nth_merchant, one_step
from cardspend.operators.levels import level_starts
from cardspend.operators.refunds import refund_matches
from cardspend.operators.typos import name_keys, similar_names
from cardspend.session import materialize

LINE = "source_file string, line_no int, account_id long, card_last4 string, merchant_name string, purchase_date date, amount_brl decimal(18,2)"


@pytest.fixture(scope="module")
def lines():
    """Few cards, merchants, days and amounts, so that many of them tie."""
    draw = random.Random(8)
    rows = []
    for i in range(700):
        day = None if draw.random() < 0.05 else dt.date(2025, 1, 1) + dt.timedelta(days=draw.randrange(25))
        amount = Decimal(draw.choice([-30, -20, -10, 0, 10, 20, 20, 30, 45])) / 4
        rows.append((f"f{draw.randrange(9)}", i, draw.randrange(2), draw.choice(["01", None]), draw.choice(["a", "", "é"]), day, amount))
    return rows


def test_each_credit_takes_the_smallest_purchase_left(spark, lines):
    taken, expected = set(), {}
    for file, no, *key, day, amount in sorted(lines, key=lambda r: (r[5] or dt.date.max, r[0], r[1])):
        if amount >= 0:
            continue
        fits = [p for p in lines if p[2:5] == tuple(key) and p[6] >= -amount and day and p[5] and p[5] <= day and p[1] not in taken]
        best = min(fits, key=lambda p: (p[6], -p[5].toordinal(), -int(p[0][1:]), -p[1]), default=None)
        expected[no] = best and (best[0], best[1], best[5], best[6])
        taken |= {best[1]} if best else set()
    found = refund_matches(spark.createDataFrame(lines, LINE).repartition(5)).collect()
    got = {r.line_no: r.purchase_file and (r.purchase_file, r.purchase_line_no, r.purchase_date, r.purchase_amount) for r in found}
    assert got == expected and len(found) == len(expected)
    assert sum(x is not None for x in expected.values()) > 50
    assert refund_matches(spark.createDataFrame([], LINE)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names(spark):
    """Names of all lengths, those around the change of keys included."""
    draw = random.Random(2)
    names = {"12345678", "1234567", "aaaaaaaaaa", "aaaaaaaaa", "a" * 300, "a" * 302, "a" * 303, "É🎈ÃÇAABB", "E🎈ÃÇAAB"}
    for length in [*range(7, 14), *range(56, 67), 200]:
        for _ in range(3):
            name = "".join(draw.choices("abé 1", k=length))
            names.add(name)
            for _ in range(4):
                new = list(name)
                for _ in range(draw.randrange(1, 4)):
                    at = draw.randrange(len(new))
                    new[at : at + draw.randrange(2)] = draw.choice(["", "x", "b"])
                names.add("".join(new))
    names = sorted(names)
    near = {}
    for a, b in itertools.combinations([n for n in names if len(n) >= 8], 2):
        if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2:
            near[a, b] = edits(a, b)
    found = similar_names(spark.createDataFrame([(n,) for n in names], "merchant string"), "merchant").collect()
    assert {(r.a, r.b): r.edits for r in found} == near
    assert len(found) == len(near) > 100


def test_padded_names_share_few_keys(spark):
    """Names padded to one length only meet those that they resemble."""
    names = [f"LOJA {a}{b} REF " + "0" * 240 + f"{i:05d}" for i, (a, b) in enumerate(itertools.product("ABCDEFGHIJ", "KLMNOPQRST"), 10007)]
    # About as many runs as divide the two kinds of keys.
    draw = random.Random(3)
    for length in range(54, 68):
        name = "".join("abcdefg"[(i * 3 + draw.randrange(2)) % 7] * 2 for i in range(length))
        names += [name, name[:20] + "x" + name[21:], name[:31] + "y" + name[31:50] + "z" + name[50:]]
    names = sorted(set(names))
    df = spark.createDataFrame([(n,) for n in names], "merchant string")
    padded, others = [n for n in names if n[0] == "L"], [n for n in names if n[0] != "L"]
    # Padded names have the same length and differ in place, so replacements suffice.
    near = {(a, b) for a, b in itertools.combinations(padded, 2) if sum(map(str.__ne__, a, b)) <= 2}
    near |= {(a, b) for a, b in itertools.combinations(others, 2) if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    assert {(r.a, r.b) for r in similar_names(df, "merchant").collect()} == near
    keys = name_keys(df.where("merchant like 'LOJA%'"), "merchant")
    assert keys.rdd.getNumPartitions() > 1
    assert keys.groupBy("key").count().agg({"count": "max"}).first()[0] <= 20


def test_affinity_step_moves_no_purchases(spark):
    rows = [(i % 50, str(i % 3), f"m{i % 7}", 0.5, 0.5) for i in range(900)]
    links = spark.createDataFrame(rows, "account_id long, card_last4 string, merchant_name string, out double, back double")
    links = links.repartition("account_id", "card_last4").sortWithinPartitions("account_id", "card_last4").persist()
    links.count()
    scores = materialize(spark.createDataFrame([("m1", 1.0)], "merchant_name string, x double"))
    plan = one_step(links, scores)._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    links.unpersist()
    assert "hashpartitioning(merchant_name" in plan and "hashpartitioning(account_id" not in plan


def test_affinity_solves_the_walk(spark, lines):
    merchants = [f"m{i}" for i in range(12)]
    draw = random.Random(1)
    # Cards 0 to 9 share merchants in a chain; card 99 shares none with them.
    rows = [("f", i, card, "01", merchants[min(card + draw.randrange(3), 10)], None, Decimal(draw.randrange(1, 9))) for i, card in enumerate(draw.choices(range(10), k=150))]
    rows += [("f", 900, 99, "01", "m11", None, Decimal(1)), ("f", 901, 3, None, "m11", None, Decimal(1)), ("f", 902, 99, "01", "m1", None, Decimal(-1))]
    df = spark.createDataFrame(rows, LINE)
    n = np.zeros((12, 100))
    for r in rows:
        if r[3] and r[6] > 0:
            n[merchants.index(r[4]), r[2]] += 1
    to_card = n / np.maximum(n.sum(1, keepdims=True), 1)
    walk = to_card @ (n / np.maximum(n.sum(0), 1)).T
    score = np.linalg.solve(np.eye(12) - walk.T / 2, np.eye(12)[2] / 2)
    found = {r.merchant_name: r for r in merchant_affinity(df, "m2").collect()}
    assert sorted(found) == sorted(merchants[:11])
    size = n.sum(1)
    for i, name in enumerate(merchants[:11]):
        assert found[name].purchases == size[i] and found[name].score == pytest.approx(score[i], rel=1e-9)
        others = [k for k in range(11) if k != 2]
        relative = score[i] / score[others].sum() / (size[i] / size[others].sum())
        assert found[name].affinity == (None if i == 2 else pytest.approx(relative, rel=1e-9))
    assert nth_merchant(df, 50) is not None and nth_merchant(df.limit(0), 1) is None
    assert merchant_affinity(df.limit(0), None).count() == 0


def test_levels_cost_least():
    def divisions(n, start=0):
        yield []
        for at in range(start + 3, n - 2):
            yield from ([at, *rest] for rest in divisions(n, at))

    draw = np.random.default_rng(3)
    for _ in range(60):
        n = int(draw.integers(3, 15))
        x = draw.choice([0.0, 10.0, 11.0, 50.0], n) + 40 * (np.arange(n) > n // 2) * draw.integers(0, 2)
        fee = np.mean(np.diff(x) ** 2) * np.log(n)
        cost = lambda d: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise([0, *d, n])) + fee * len(d)
        least = min(divisions(n), key=lambda d: (round(cost(d), 6), len(d), d))
        assert level_starts(x) == least
    assert level_starts(np.full(9, 5.0)) == []
