"""Past states, patches, typed schemas, near names, summaries and layouts against plain versions."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docstream.functions.patch import apply_patch, diff
from docstream.operators import changes, layout, scan, similar, typed
from docstream.operators.collection import document_json
from docstream.plans import family, feed
from docstream.sources.feed import POSITION
from tables import data_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def _versions(spark, d):
    return [r.asDict(recursive=True) for r in family.family_document_history(spark, d).collect()]


@FOLDERS
def test_lookup_as_of_request(spark, folder):
    d = data_dir(folder)
    by_id = defaultdict(list)
    for v in _versions(spark, d):
        by_id[v["id"]].append(v)
    want = {}
    for r in spark.read.parquet(f"{d}/doc_requests.parquet").collect():
        ours = (r.database, r.collection) == ("familydb", "families")
        hit = [v for v in by_id[r.doc_id] if ours and v["valid_from"] <= r.requested_at
               and (v["valid_to"] is None or v["valid_to"] > r.requested_at)]
        want[r.request_id] = (r.doc_id, bool(hit), *(hit[0][c] if hit else None for c in ("version", "lastName", "district", "isRegistered")))
    got = family.lookup_as_of_request(spark, d).collect()
    assert {r.request_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


@FOLDERS
def test_enrollment_history(spark, folder):
    d = data_dir(folder)
    midnight = lambda day: dt.datetime.combine(day + dt.timedelta(1), dt.time())
    versions = [v for v in _versions(spark, d) if v["isRegistered"] and v["children"]]
    days = {t.date() for v in versions for t in (v["valid_from"], v["valid_to"]) if t}
    want = {}
    for district in {v["district"] for v in versions}:
        before = 0
        for day in sorted(days):
            now = sum(len(v["children"]) for v in versions if v["district"] == district and v["valid_from"] < midnight(day)
                      and (v["valid_to"] is None or v["valid_to"] >= midnight(day)))
            if now != before:
                want[district, day] = (now, now - before)
            before = now
    assert {(r.district, r.day): (r.children, r.change) for r in family.enrollment_history(spark, d).collect()} == want


@FOLDERS
def test_change_log_rebuilds_every_version(spark, folder):
    d = data_dir(folder)
    history = family.family_document_history(spark, d)
    states = {(r.id, r.version): json.loads(r.json) for r in history.select("id", "version", document_json(history).alias("json")).collect()}
    log = {(r.id, r.version): r for r in family.family_change_log(spark, d).collect()}
    assert log.keys() == {k for k in states if k[1] > 1}
    for (i, version), row in log.items():
        before, after = states[i, version - 1], states[i, version]
        assert apply_patch(before, json.loads(row.patch)) == after
        assert row.changed == ",".join(k for k in after if json.dumps(before[k]) != json.dumps(after[k]))


def test_patches_touch_as_little_as_possible():
    cases = [([1, 2, 3], [0, 1, 2, 3], 1), ([1, 2, 3], [1, 3], 1), ([], None, 1), ({"a": True}, {"a": 1}, 1), ({"a": 1}, {"a": 1}, 0),
             ({"a/b~": {"c": 1, "d": 2}}, {"a/b~": {"c": 1, "e": 2}}, 2), ([1, [2, 3], 4], [[2, 5], 4, 6], 3), ("x", {"y": []}, 1)]
    for a, b, most in cases:
        patch = diff(a, b)
        assert json.dumps(apply_patch(a, patch)) == json.dumps(b) and len(patch) == most


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_texts_equal_comparing_all(spark):
    base = ["sovbec|ann|bo|ost", "éa|b|c", "", "ab", "sovbec|ann|bob|ost"]
    edits = {t[:i] + x + t[i + n:] for t in base for i in range(len(t) + 1) for x in ("", "z", "éz") for n in (0, 1, 2)}
    asked, stored = sorted(edits)[::2] + ["far away from all"], [(f"f.{i % 40}{i}", t) for i, t in enumerate(sorted(edits)[1::5] * 2)]
    want = {}
    for text in asked:
        distance, i = min((_distance(text, t), i) for i, t in stored)
        if distance <= 2:
            want[text] = (i, distance)
    found = similar.nearest_texts(spark.createDataFrame([(t,) for t in asked], "text string"), spark.createDataFrame(stored, "id string, text string"))
    assert {r.text: (r.id, r.distance) for r in found.collect()} == want


@FOLDERS
def test_records_without_id_are_attached(spark, folder):
    d = data_dir(folder)
    typed_rows = [r for r in feed.xml_to_typed(spark, d).collect() if r.reason is None and not r.id]
    plain = lambda x: (x or "").strip(" ").lower()
    text = lambda r: "|".join([plain(r.lastName), *(plain(p.firstName) for p in r.parents or []), *(plain(c.firstName) for c in r.children or []),
                               plain(r.address.city if r.address else None)])
    docs = [(r.id, text(r)) for r in spark.read.parquet(f"{d}/family_docs.parquet").collect() if plain(r.lastName)]
    want = {}
    for r in typed_rows:
        near = min(((_distance(text(r), t), i) for i, t in docs if abs(len(t) - len(text(r))) < 3), default=(9, None)) if plain(r.lastName) else (9, None)
        want[r.topic, r.partition, r.offset] = (near[1], near[0]) if near[0] <= 2 else (None, None)
    got = feed.attach_records_without_id(spark, d).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def _holds(typed_value, value, field):
    """Whether a typed value gives back the document's value."""
    if field.repeated and value is not None:
        value = value if isinstance(value, list) else [value]
        single = typed.Field(field.kinds, False, field.fields)
        return len(typed_value) == len(value) and all(_holds(t, v, single) for t, v in zip(typed_value, value))
    if value is None:
        return typed_value is None
    if field.type == "object":
        value = value if isinstance(value, dict) else {"content": value}
        return all(_holds(typed_value[k], value.get(k), f) for k, f in field.fields.items()) and value.keys() <= field.fields.keys()
    if field.type == "string":
        return typed_value == (value if isinstance(value, str) else json.dumps(value))
    return typed_value is value if isinstance(value, bool) else Decimal(str(typed_value)) == Decimal(repr(value))


def test_typed_table_loses_nothing(spark):
    texts = ['{"a":{"x":1,"ns:y":[true,false]},"b":1.25}', '{"a":[{"x":2.5},{"x":null,"z":"t"}],"b":1234567890123456789}', '{"a":"plain","c":[1,"two"]}',
             '{"a":{"content":"c"},"c":null,"d":{},"e":null}', "{}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "offset long, text string").select("offset", F.parse_json("text").alias("doc"))
    fields = typed.document_fields(docs)
    rows = set(typed.field_rows(fields))
    assert rows == {("a", "object", True), ("a/x", "number", False), ("a/ns:y", "boolean", True), ("a/z", "string", False), ("a/content", "string", False),
                    ("b", "number", False), ("c", "string", True), ("d", "object", False), ("e", None, False)} | (
        {("d/content", None, False)} & rows)
    for r in typed.typed_documents(docs, fields, ["offset"]).collect():
        assert _holds(r.doc.asDict(recursive=True), json.loads(texts[r.offset]), fields), r


def test_typed_table_of_the_feed(spark):
    d = data_dir("odd")
    documents = feed.accepted(spark, d).select(*POSITION, "doc").cache()
    fields = typed.document_fields(documents)
    assert {tuple(r) for r in feed.typed_table_from_documents(spark, d).collect()} == set(typed.field_rows(fields))
    rows = typed.typed_documents(documents, fields, POSITION).join(documents.select(*POSITION, F.to_json("doc").alias("json")), POSITION).collect()
    assert len(rows) == documents.count() and all(_holds(r.doc.asDict(recursive=True), json.loads(r.json), fields) for r in rows)


@FOLDERS
def test_weekly_profile_stays_within_its_bounds(spark, folder):
    d = data_dir(folder)
    records = {(r.topic, r.partition, r.offset): r for r in spark.read.parquet(f"{d}/feed_messages.parquet").collect()}.values()
    got = {(r.topic, r.day): r for r in feed.weekly_feed_profile(spark, d).collect()}
    assert got.keys() == {(r.topic, r.timestamp.date()) for r in records}
    for (topic, day), row in got.items():
        span = [r for r in records if r.topic == topic and 0 <= (day - r.timestamp.date()).days < 7]
        keys, sizes = {bytes(r.key) for r in span if r.key is not None}, sorted(len(r.value) for r in span if r.value is not None)
        assert row.positions == len(span) and abs(row.distinct_keys - len(keys)) <= 0.05 * len(keys)
        for q, size in ((0.5, row.p50), (0.99, row.p99)):
            ranks = [i for i, s in enumerate(sizes, 1) if s == size]
            assert (size is None and not sizes) or min(abs(i - math.ceil(q * len(sizes))) for i in ranks) <= 0.02 * len(sizes)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ranges_skip_files(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/family_docs.parquet")
    for r in family.collection_for_range_reads(spark, data_dir(folder)).collect():
        values = sorted(v for (v,) in docs.select(r.field).collect() if v is not None)
        lo, hi = (values[len(values) * i // 10] for i in (6, 7))
        assert r.rows == sum(lo <= v < hi for v in values) and r.files_read <= r.files
        if len(values) >= 5000 and Counter(values).most_common(1)[0][1] <= len(values) / 100:
            assert r.files >= 64 and r.files_read < r.files / 2


def test_values_and_running_minimum_in_one_busy_group(spark):
    rows = spark.range(5000).select(F.lit("g").alias("g"), F.col("id").alias("at"), F.when(F.col("id") % 7 == 0, 9000 - F.col("id")).alias("v"))
    out = {r["at"]: (r.low, r.last) for r in scan.running(scan.running(rows, ["g"], ["at"], "v", "low"), ["g"], ["at"], "v", "last", latest=True).collect()}
    assert out == {i: (9000 - i // 7 * 7,) * 2 for i in range(5000)}
    assert scan.values_at(rows, "at", [F.lit(0), F.col("n") / 2, F.col("n")]) == [0, 2500, None]


def test_bucketed_collection_is_read_where_it_lies(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/family_docs.parquet")
    spark.sql("DROP TABLE IF EXISTS bucketed_families")
    layout.write_bucketed(docs, "bucketed_families", 4)
    stored, ids = spark.table("bucketed_families"), docs.select("id").where("isRegistered").repartition(3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = changes.existence(ids, stored)
        plan = found._jdf.queryExecution().executedPlan().toString()
        stored_side = plan[plan.index("SortMergeJoin"):].split("FileScan parquet spark_catalog")[0].rsplit("\n", 6)[1:]
        assert plan.count("Exchange hashpartitioning") == 1 and not any("Exchange hashpartitioning" in line for line in stored_side)
        assert found.where("exists").count() == ids.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE bucketed_families")
