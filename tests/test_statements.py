"""Statement-level jobs against brute-force answers on hand-made rows
(all accounts, files and dates below are invented)."""

import datetime as dt
import itertools
import random
from cardspend.operators.statements import merge_restatements, merged_view, out_of_order_files


def test_out_of_order_matches_pairwise_count(spark):
    rnd = random.Random(3)
    rows = []
    for acct in range(4):
        for i in range(25):
            closing = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 700))
            received = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 800))
            rows.append((f"conta_{acct}/Fatura_{i}.csv", acct, closing, received))
    # ties on closing date and on arrival time
    rows.append(("conta_0/Fatura_tie.csv", 0, rows[0][2], rows[0][3]))
    df = spark.createDataFrame(rows, "source_file string, account_id bigint, closing_date date, received_at timestamp_ntz")
    got = {r.source_file: (r.overtaken, r.lag_days) for r in out_of_order_files(df).collect()}
    expected = {}
    for f in rows:
        n = sum(1 for g in rows if g[1] == f[1] and g[2] > f[2] and g[3] < f[3])
        if n:
            expected[f[0]] = (n, (f[3].date() - f[2]).days)
    assert got == expected


def components_by_union_find(edges, cards):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c in cards:
        find(("c", c))
    for name, card in edges:
        a, b = find(("n", name)), find(("c", card))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        cs = sorted(m[1] for m in members if m[0] == "c")
        ns = [m for m in members if m[0] == "n"]
        for c in cs:
            out[c] = (cs[0], len(ns), len(cs))
    return out


def test_restatement_merge_is_order_free_and_idempotent(spark):
    fschema = "account_id bigint, closing_date date, received_at timestamp_ntz, source_file string"
    lschema = fschema + ", line_no int, amount_brl int"
    d = dt.date(2025, 1, 10)
    f1 = (1, d, dt.datetime(2025, 1, 11), "Fatura_2025-01-10.csv")
    f2 = (1, d, dt.datetime(2025, 1, 15), "Fatura_2025-01-10 (2).csv")
    f3 = (2, d, dt.datetime(2025, 1, 12), "other.csv")
    f4 = (2, d, dt.datetime(2025, 1, 20), "other (2).csv")  # a correction without lines
    f5 = (3, d, dt.datetime(2025, 1, 13), "third.csv")
    batches = [
        ([f1], [(*f1, i, i) for i in range(1, 4)]),
        ([f2], [(*f2, i, 10 * i) for i in range(1, 3)]),
        ([f3, f5], [(*f3, 1, 5), (*f5, 1, 7)]),
        ([f4], []),
    ]
    frames = [(spark.createDataFrame(f, fschema), spark.createDataFrame(l, lschema)) for f, l in batches]
    results = []
    orders = list(itertools.permutations(frames))
    for order in (orders[0], orders[-1], orders[7], orders[16]):
        state = None
        for files, lines in order:
            state = merge_restatements(state, files, lines)
        state = merge_restatements(state, *order[0])  # re-applying changes nothing
        view = merged_view(*state)
        results.append(sorted(tuple(sorted(r.asDict().items())) for r in view.collect()))
    assert all(r == results[0] for r in results)
    assert {dict(r)["source_file"] for r in results[0]} == {"Fatura_2025-01-10 (2).csv", "third.csv"}


def _raw(spark, rows):
    """Kept lines of which only the file, number, date and amount vary."""
    rest = ", ".join(f"'x' AS {c}" for c in ("holder_name", "card_last4", "category_name", "merchant_name", "installment_text", "amount_usd", "fx_rate"))
    return spark.createDataFrame(rows, "source_file string, line_no int, purchase_date string, amount_brl string, copies long").selectExpr("*", *rest.split(", "))


def test_gaps_name_months_without_a_usable_file(spark):
    from cardspend.operators.statements import statement_gaps

    rows = [("Fatura_1.csv", dt.date(2024, 11, 5), "Categoria"), ("other.csv", dt.date(2024, 12, 5), "Categoria"), ("Fatura_2.csv", dt.date(2025, 2, 5), "Categoria")]
    files = spark.createDataFrame([(a, 7, b, c) for a, b, c in rows], "source_file string, account_id long, closing_date date, header_text string")
    assert sorted(map(tuple, statement_gaps(files).collect())) == [(7, 2024, 12, 1), (7, 2025, 1, 0)]
