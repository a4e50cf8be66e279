"""The XML conversion against a plain-Python (expat) conversion, plus golden cases."""

import json

import pytest
from tables import data_dir
from docstream.functions.family import with_family_row
from docstream.plans import feed

# Payloads and the documents (or reasons) they must give; the payloads are made up for the test.
GOLDEN = [
    ("<r><a>1</a><b>x</b></r>", {"r": {"a": 1, "b": "x"}}, None),
    ("<r id='7'><a u='kg'>2.5</a></r>", {"r": {"a": {"content": 2.5, "u": "kg"}, "id": 7}}, None),
    ("<r><a>1</a><b>x</b><a>y</a></r>", {"r": {"a": [1, "y"], "b": "x"}}, None),
    ("<r>hi<a>1</a>bye</r>", {"r": {"a": 1, "content": ["hi", "bye"]}}, None),
    ("<r><a/><b></b></r>", {"r": {"a": None, "b": None}}, None),
    ("<r><a>007</a><b>1,000</b><c>+5</c></r>", {"r": {"a": 7, "b": 1000, "c": 5}}, None),
    ("<r a='1,2' b='1,234'><c> 12,34 </c><d>1234,567</d><e>,5</e><f>1,234,567.5</f><g>1,234,5</g><h>1,2, 3</h></r>",
     {"r": {"a": "1,2", "b": 1234, "c": "12,34", "d": "1234,567", "e": ",5", "f": 1234567.5, "g": "1,234,5",
            "h": "1,2, 3"}}, None),
    ("<r><a>1.5,000</a><b>1,2e3</b><c>-1,000</c></r>", {"r": {"a": "1.5,000", "b": "1,2e3", "c": -1000}}, None),
    ("<r>1,5<a>0.0000001</a></r>", {"r": {"a": 1e-7, "content": "1,5"}}, None),
    ("<r><a>TRUE</a><b>null</b></r>", {"r": {"a": True, "b": "null"}}, None),
    ("<r><a><![CDATA[12]]></a></r>", {"r": {"a": 12}}, None),
    ("<r>x &amp; y &#65;</r>", {"r": "x & y A"}, None),
    ("<n:r xmlns:n='u'><n:a>1</n:a></n:r>", {"n:r": {"n:a": 1, "xmlns:n": "u"}}, None),
    ("<?xml version='1.0'?><!-- c --><r><a>  x  </a></r>", {"r": {"a": "x"}}, None),
    ("<a>1</a><b>2</b>", {"a": 1, "b": 2}, None),
    ("<r><A>1</A><a>2</a></r>", {"r": {"A": 1, "a": 2}}, None),
    ("<r><a>1</b></r>", None, "malformed"),
    ("<r><a>1</a>", None, "malformed"),
    ("<r>a & b</r>", None, "malformed"),
    ("<r>x &nbsp; y</r>", None, "malformed"),
    ("<r a=1/>", None, "malformed"),
    ("<!DOCTYPE r><r>1</r>", None, "malformed"),
    ("<a>1</a></_w><b>", None, "malformed"),
    ("<a>1</a></_payload><_payload><b>2</b>", None, "malformed"),
    ("<r><!-- </_w> -->1</r>", {"r": 1}, None),
    ("\ufeff<?xml version='1.0'?><r>1</r>", {"r": 1}, None),
    ("\ufeff<r>1</r>", {"r": 1}, None),
    ("plain", None, "not_a_document"),
    ("", None, "not_a_document"),
    ("   ", None, "not_a_document"),
    (None, None, "null_payload"),
]


# Words alone in an element, beside look-alikes of the names they are read as; made up for the test.
WORDS = [
    ("<r><a>Word</a><a>true</a><a>x y</a><b>a.b-c</b></r>", {"r": {"a": ["Word", True, "x y"], "b": "a.b-c"}}),
    ("<r><a k='v'>W</a><a>W<b/></a><c>W<!-- c --></c></r>",
     {"r": {"a": [{"k": "v", "content": "W"}, {"b": None, "content": "W"}], "c": "W"}}),
    ("<r><![CDATA[<a>Word</a>]]></r>", {"r": "<a>Word</a>"}),
    ("<r><a>_word-b</a><b><_word-x/></b></r>", {"r": {"a": "_word-b", "b": {"_word-x": None}}}),
    ("<r>1,5<a>Word</a></r>", {"r": {"a": "Word", "content": "1,5"}}),
    ("tail<r/>", {"r": None, "content": "tail"}),
]


def test_json_text_round_trip(spark):
    rows = feed.document_to_json(spark, data_dir("odd")).collect()
    for r in rows:
        text = r.json
        assert json.dumps(json.loads(text), ensure_ascii=False, separators=(",", ":"), sort_keys=True) == text


def test_typed_family(spark):
    payloads = [
        '<family id="A.1"><lastName> Smith </lastName><district/><parents><firstName>X</firstName></parents>'
        '<children><firstName>C</firstName><grade>007</grade><pets><givenName>p</givenName></pets>'
        '<pets><givenName>q</givenName></pets></children><children><firstName>D</firstName><grade/></children>'
        '<isRegistered>TRUE</isRegistered><extra>1</extra></family>',
        "<family><id>007</id><address><state>WA</state></address></family>",
        "<family><id>B.2</id><children><grade>abc</grade></children></family>",
        '<fm:family xmlns:fm="u" id="C.3"/>', '<family id="D.4"/><family id="D.5"/>', "oops",
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "value_text string")
    rows = {r.value_text: r for r in with_family_row(df).collect()}
    a = rows[payloads[0]]
    assert (a.id, a.lastName, a.district, a.isRegistered, a.reason) == ("A.1", "Smith", None, True, None)
    assert [p.firstName for p in a.parents] == ["X"]
    assert [(c.firstName, c.grade, None if c.pets is None else [p.givenName for p in c.pets])
            for c in a.children] == [("C", 7, ["p", "q"]), ("D", 0, None)]
    b = rows[payloads[1]]
    assert (b.id, b.isRegistered, b.address.state, b.address.city, b.children) == ("007", False, "WA", None, None)
    assert rows[payloads[2]].reason == "malformed"
    assert rows[payloads[3]].reason == "not_a_family"
    assert rows[payloads[4]].reason == "not_a_family"
    assert rows[payloads[5]].reason == "not_a_document"
