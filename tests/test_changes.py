"""Change operators against a one-change-at-a-time Python simulation."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tables import data_dir, norm
from docstream.operators import changes, scan
from docstream.plans import family

FIELDS = ["lastName", "district", "parents", "children", "address", "isRegistered"]


def _blank(i):
    return i is None or i.strip(" ") == ""


def _simulate(folder):
    docs = pd.read_parquet(f"{data_dir(folder)}/family_docs.parquet")
    chg = pd.read_parquet(f"{data_dir(folder)}/family_changes.parquet")
    chg = chg.drop_duplicates(subset=["change_id"]).sort_values(["changed_at", "change_id"])
    store = {r["id"]: {**{f: r[f] for f in FIELDS}, "_ts": r["_ts"]} for r in docs.to_dict("records")}
    outcomes = {}
    for c in chg.to_dict("records"):
        i, op = c["id"], c["op"]
        if _blank(i):
            outcomes[c["change_id"]] = "invalid_id"
            continue
        present = i in store
        new = {**{f: c[f] for f in FIELDS}, "_ts": c["changed_at"]}
        if op == "create":
            outcomes[c["change_id"]] = "exists" if present else "created"
            if not present:
                store[i] = new
        elif op == "replace":
            outcomes[c["change_id"]] = "replaced" if present else "not_found"
            if present:
                store[i] = new
        else:
            outcomes[c["change_id"]] = "deleted" if present else "not_found"
            store.pop(i, None)
    return store, outcomes


def _py(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return [_py(x) for x in v]
    if isinstance(v, dict):
        return {k: _py(x) for k, x in v.items()}
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if v is not None and not isinstance(v, (list, dict, str, bool, int, float)) and pd.isna(v):
        return None
    return norm(v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunks", [None, 50])
def test_apply_in_order(spark, folder, chunks):
    store, outcomes = _simulate(folder)
    d = data_dir(folder)
    rows, got_outcomes = changes.apply_in_order(
        spark.read.parquet(f"{d}/family_docs.parquet"), spark.read.parquet(f"{d}/family_changes.parquet"),
        chunks=chunks)
    got = {r["id"]: {f: norm(r[f]) for f in [*FIELDS, "_ts"]} for r in rows.collect()}
    want = {i: {f: _py(v) for f, v in doc.items()} for i, doc in store.items()}
    assert json.dumps(got, sort_keys=True, default=str) == json.dumps(want, sort_keys=True, default=str)
    valid = {r.change_id: r.outcome for r in got_outcomes.collect()}
    assert valid == {k: v for k, v in outcomes.items() if v != "invalid_id"}


def test_outcomes_job_covers_every_change(spark):
    _, outcomes = _simulate("odd")
    got = {r.change_id: r.outcome for r in family.family_changes_outcomes(spark, data_dir("odd")).collect()}
    assert got == outcomes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunks", [None, 50])
def test_document_versions(spark, folder, chunks):
    d = data_dir(folder)
    docs = pd.read_parquet(f"{d}/family_docs.parquet")
    chg = pd.read_parquet(f"{d}/family_changes.parquet").drop_duplicates(subset=["change_id"])
    _, outcomes = _simulate(folder)
    want = {(r["id"], 1): [{f: _py(r[f]) for f in FIELDS}, _py(r["_ts"]), None] for r in docs.to_dict("records")}
    newest = {i: 1 for i in docs["id"]}
    for c in chg.sort_values(["changed_at", "change_id"]).to_dict("records"):
        if outcomes[c["change_id"]] in ("replaced", "deleted"):
            want[c["id"], newest[c["id"]]][2] = _py(c["changed_at"])
        if outcomes[c["change_id"]] in ("created", "replaced"):
            newest[c["id"]] = newest.get(c["id"], 0) + 1
            want[c["id"], newest[c["id"]]] = [{f: _py(c[f]) for f in FIELDS}, _py(c["changed_at"]), None]
    rows = changes.document_versions(spark.read.parquet(f"{d}/family_docs.parquet"),
                                     spark.read.parquet(f"{d}/family_changes.parquet"), chunks).collect()
    got = {(r.id, r.version): [{f: norm(r[f]) for f in FIELDS}, norm(r.valid_from), norm(r.valid_to)] for r in rows}
    assert len(rows) == len(want) and got == want


def test_insert_is_idempotent(spark):
    d = data_dir("odd")
    docs = spark.read.parquet(f"{d}/family_docs.parquet")
    chg = spark.read.parquet(f"{d}/family_changes.parquet")
    inserted, _ = changes.insert_absent(docs, chg)
    after = docs.unionByName(inserted)
    again, outcomes = changes.insert_absent(after, chg)
    assert again.count() == 0
    assert outcomes.where(F.col("outcome") == "created").count() == 0


def test_scans_match_single_windows(spark):
    rows = [("a", 0, o, o * 7 % 11) for o in range(0, 40)] + [("a", 1, o, o % 5) for o in range(3, 30, 2)]
    df = spark.createDataFrame(rows, "t string, p int, o bigint, v bigint")
    numbered = scan.dense_number(df, ["t", "p", "o"], "n", chunk=4)
    got = [r.n for r in numbered.orderBy("t", "p", "o").collect()]
    assert got == list(range(len(rows)))
    prior = scan.max_before(df, ["t", "p"], "o", "v", "m", chunk=4).collect()
    for r in prior:
        earlier = [v for t, p, o, v in rows if (t, p) == (r.t, r.p) and o < r.o]
        assert r.m == (max(earlier) if earlier else None)
