"""One id carrying a third of all changes: the chunked ordered scan stays exact."""

import datetime as dt
import random

import pandas as pd

from docstream.operators import changes

FIELDS = ["lastName", "district", "parents", "children", "address", "isRegistered"]
SCHEMA_DOCS = ("id string, lastName string, district string, "
               "parents array<struct<familyName:string,firstName:string>>, "
               "children array<struct<familyName:string,firstName:string,gender:string,grade:int,"
               "pets:array<struct<givenName:string>>>>, "
               "address struct<state:string,county:string,city:string>, isRegistered boolean, _ts timestamp")
SCHEMA_CHANGES = ("change_id bigint, op string, id string, lastName string, district string, "
                  "parents array<struct<familyName:string,firstName:string>>, "
                  "children array<struct<familyName:string,firstName:string,gender:string,grade:int,"
                  "pets:array<struct<givenName:string>>>>, "
                  "address struct<state:string,county:string,city:string>, isRegistered boolean, "
                  "changed_at timestamp")


def _made_up_rows():
    rng = random.Random(11)
    start = dt.datetime(2026, 1, 1)
    docs = [(f"f{i}", f"L{i}", None, None, None, None, True, start) for i in range(0, 60, 2)]
    chg = []
    for cid in range(3000):
        i = "hot" if cid % 3 == 0 else f"f{rng.randrange(60)}"
        op = rng.choice(["create", "replace", "delete"])
        at = start + dt.timedelta(minutes=rng.randrange(100 * 60))
        chg.append((cid, op, i, f"N{cid}", None, None, None, None, cid % 2 == 0, at))
    return docs, chg


def _simulate(docs, chg):
    store = {d[0]: d[1] for d in docs}
    for c in sorted(chg, key=lambda c: (c[9], c[0])):
        cid, op, i = c[0], c[1], c[2]
        if op == "create" and i not in store:
            store[i] = c[3]
        elif op == "replace" and i in store:
            store[i] = c[3]
        elif op == "delete":
            store.pop(i, None)
    return store


def test_hot_id_ordered_changes(spark):
    docs, chg = _made_up_rows()
    rows, outcomes = changes.apply_in_order(spark.createDataFrame(docs, SCHEMA_DOCS),
                                            spark.createDataFrame(chg, SCHEMA_CHANGES), chunks=20)
    assert {r.id: r.lastName for r in rows.collect()} == _simulate(docs, chg)
    hot = pd.DataFrame([r.asDict() for r in outcomes.where("id = 'hot'").collect()])
    assert len(hot) == 1000
