"""Events, repaired payloads and the named collection against plain-Python versions."""

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute_xml import convert
from tables import data_dir, norm
from docstream.functions.xml import mended
from docstream.operators.erase import erase, erasure_requests, ids_named
from docstream.plans import feed, loads

# Made up for the test: each faulty text and its repair.
REPAIRS = [
    ("<a>Ka & co &amp; &#38; &#x2F; &nbsp;</a>", "<a>Ka &amp; co &amp; &#38; &#x2F; &amp;nbsp;</a>"),
    ("<a><!-- x & y --><![CDATA[1 & 2]]>&</a>", "<a><!-- x & y --><![CDATA[1 & 2]]>&amp;</a>"),
    ("""<!DOCTYPE a [<!-- don't ]> --><!ENTITY b "]>">]><a>&b;</a>""", "<a>&amp;b;</a>"),
    ('<!DOCTYPE a SYSTEM "x>y.dtd"><a/>', "<a/>"),
    ("<a><!-- <!DOCTYPE a> --></a>", "<a><!-- <!DOCTYPE a> --></a>"),
    ("<a>" + "& " * 50_000 + "</a>", "<a>" + "&amp; " * 50_000 + "</a>"),
    (None, None), ("", ""),
]


def test_mended(spark):
    rows = spark.createDataFrame(REPAIRS, "text string, want string")
    assert not rows.where(~mended(F.col("text")).eqNullSafe(F.col("want"))).select(F.substring("text", 1, 90)).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_rejected_payloads(spark, folder):
    broken = {(r.topic, r.partition, r.offset): r.payload for r in feed.parse_rejects(spark, data_dir(folder)).collect()
              if r.reason == "malformed"}
    rows = loads.repair_rejected_payloads(spark, data_dir(folder)).collect()
    assert len(rows) == len(broken) and any(r.repaired for r in rows)
    for r in rows:
        text = re.sub(r"<!DOCTYPE[^>\[]*>", "", broken[r.topic, r.partition, r.offset])
        doc, reason = convert(re.sub(r"&(?!(amp|lt|gt|quot|apos|#\d+|#x[0-9A-Fa-f]+);)", "&amp;", text))
        assert r.repaired == (reason is None) == (r.id is not None), text
        assert (json.loads(r.doc) if r.doc else None) == doc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_family_events(spark, folder):
    d = data_dir(folder)
    docs = {r.id: r.asDict(recursive=True) | {"applied": 0}
            for r in spark.read.parquet(f"{d}/family_docs.parquet").collect()}
    accepted = feed.accepted(spark, d, "family-events").select("timestamp", "partition", "offset", "value_text").collect()
    for e in sorted(accepted, key=lambda r: (r.timestamp, r.partition, r.offset)):
        event, _ = convert(e.value_text)
        kind = next(iter(event))
        if len(event) > 1 or kind not in ("petRegistration", "gradeChange") or not isinstance(event[kind], dict):
            continue
        event = event[kind]
        doc = docs.get(str(event.get("familyId")))
        child = next((c for c in (doc or {}).get("children") or [] if c["firstName"] == event.get("child")), None)
        value = event.get("givenName" if kind == "petRegistration" else "grade")
        if child is None or value is None or (kind == "gradeChange" and not isinstance(value, int)):
            continue
        if kind == "petRegistration":
            child["pets"] = (child["pets"] or []) + [{"givenName": str(value)}]
        else:
            child["grade"] = value
        doc["applied"] += 1
        doc["_ts"] = e.timestamp
    got = {r.id: norm(r) for r in loads.apply_family_events(spark, d).collect()}
    assert got == {i: norm(doc) for i, doc in docs.items()}
    assert folder == "odd" or sum(doc["applied"] for doc in docs.values()) > 0


# Made up for the test: payloads and the ids they name.
NAMED = [
    ('<family id="A.1"><id> B.2 </id><ns:id>C.3</ns:id></family>', ["A.1", "B.2", "C.3"]),
    ("<x familyId='A &amp; B' paid=\"no\" n:id = \"D\"><id><![CDATA[E]]></id>", ["A & B", "D", "E"]),
    ('<a><!-- <b id="F"/> --><identity>G</identity><id><b>H</b></id><id>I</a>', ["I"]),
    ("", []),
]


def test_ids_named(spark):
    got = spark.createDataFrame(NAMED, "text string, want array<string>").select("text", "want", ids_named(F.col("text")).alias("got"))
    for r in got.collect():
        assert r.got == r.want, r.text


def test_erase_families(spark):
    d = data_dir("odd")
    t = {kind: pd.read_parquet(f"{d}/{name}.parquet") for kind, name in loads.FAMILY_TABLES.items()}
    asked = t["changes"][t["changes"].op == "delete"].id
    asked = {i for i in asked if i is not None and i.strip(" ")}
    texts = [("" if v is None else bytes(v).decode(), None if k is None else bytes(k).decode())
             for k, v in zip(t["messages"].key, t["messages"].value)]
    rows = {r.id: r for r in loads.erase_families(spark, d).collect()}
    assert set(rows) == asked
    for i, r in rows.items():
        members = t["members"][t["members"].family_id == i].member_id
        forms = (f'id="{i}"', f'familyId="{i}"', f"id='{i}'", f"<id>{i}</id>")
        assert (r.documents, r.changes, r.households, r.members, r.pets, r.messages) == (
            (t["documents"].id == i).sum(), ((t["changes"].id == i) & (t["changes"].op != "delete")).sum(),
            (t["households"].family_id == i).sum(), len(members), t["pets"].member_id.isin(members).sum(),
            sum(key == i or any(f in text for f in forms) for text, key in texts)), i
    tables = {kind: spark.read.parquet(f"{d}/{name}.parquet") for kind, name in loads.FAMILY_TABLES.items()}
    left, report = erase(erasure_requests(tables["changes"]), tables)
    totals = report.select(*[F.sum(kind) for kind in tables if kind != "messages"]).first()
    assert [tables[k].count() - left[k].count() for k in tables if k != "messages"] == list(totals)
    again = erase(erasure_requests(left["changes"]), left)[1]
    assert not again.where(" or ".join(f"{kind} > 0" for kind in tables)).count()
