"""Check-up consolidation and consecutive runs against plain Python versions."""

from __future__ import annotations

import random
from decimal import Decimal

from ledgerloom.operators.checkup import consecutive_runs, consolidate

SCHEMA = ("doc long, productname string, productvalue string, ean string, container string, "
          "capacity decimal(24,6), qty decimal(24,6), seq long")


def _rows(n=60, seed=7):
    rnd = random.Random(seed)
    names = ["Äpfel", "apfel", "Birne ", "Birne", "Zwiebel"]
    rows = []
    for i in range(n):
        name = rnd.choice(names)
        rows.append((rnd.choice([1, 2]), name, name.strip().upper()[:3], rnd.choice([None, "400", "401"]),
                     rnd.choice([None, "IFCO"]), rnd.choice([None, Decimal("6"), Decimal("6.000")]),
                     Decimal(rnd.randint(1, 9)), i))
    return rows


def test_consolidate_treats_nulls_as_equal(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc, r.productvalue, r.container, r.capacity): (r.qty, r.productname, r.ean)
           for r in consolidate(df, ["doc"], ["productvalue", "container", "capacity"], ["qty"]).collect()}
    want = {}
    for doc, name, value, ean, cont, cap, qty, _ in rows:
        key = (doc, value, cont, cap)
        q, best = want.get(key, (Decimal(0), None))
        cand = (name.encode(), ean is not None, (ean or "").encode(), name, ean)
        want[key] = (q + qty, cand if best is None or cand > best else best)
    assert {k: (v[0], v[1][3], v[1][4]) for k, v in want.items()} == got


def test_consecutive_runs_split_a_key_when_others_sort_between(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    keys = ["productvalue", "container", "capacity"]
    got = sorted((r.doc, r.position, r.productvalue, r.qty, r.productname)
                 for r in consecutive_runs(df, ["doc"], ["productname", "seq"], keys, ["qty"]).collect())
    want = []
    for doc in (1, 2):
        part = sorted((r for r in rows if r[0] == doc), key=lambda r: (r[1].encode(), r[7]))
        run, prev = 0, None
        for r in part:
            key = (r[2], r[4], r[5])
            if prev is None or key != prev:
                run += 1
                want.append([doc, run * 10, r[2], Decimal(0), None])
            want[-1][3] += r[6]
            want[-1][4] = r[1]
            prev = key
    assert got == sorted(tuple(w) for w in want)
