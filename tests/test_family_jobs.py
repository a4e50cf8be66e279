"""Typed family rows and nested documents against plain-Python versions."""

import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from brute_xml import convert
from tables import data_dir, norm
from docstream.plans import family, feed

INTAKE = ("family-intake", "family-intake-retry")
_DECL = re.compile(r"^\s*<\?xml[^>]*\?>")


class Misfit(Exception):
    pass


def _text(el):
    if el is None:
        return None
    t = "".join(el.itertext()).strip()
    return t or None


def _field(el, name):
    if name in el.attrib:
        return el.attrib[name].strip() or None
    return _text(el.find(name))


def _grade(el):
    t = _field(el, "grade")
    if t is None:
        return 0
    if not re.fullmatch(r"[+-]?\d+", t):
        raise Misfit(t)
    return int(t)


def _registered(el):
    t = _field(el, "isRegistered")
    if t is None:
        return False
    if t.lower() not in ("true", "false"):
        raise Misfit(t)
    return t.lower() == "true"


def typed(payload):
    doc, reason = convert(payload)
    if reason:
        return None, reason
    if list(doc) != ["family"] or isinstance(doc["family"], list):
        return None, "not_a_family"
    root = ET.fromstring(_DECL.sub("", payload, count=1))
    try:
        parents = [{"familyName": _field(p, "familyName"), "firstName": _field(p, "firstName")}
                   for p in root.findall("parents")] or None
        children = []
        for c in root.findall("children"):
            pets = [{"givenName": _field(p, "givenName")} for p in c.findall("pets")] or None
            children.append({"familyName": _field(c, "familyName"), "firstName": _field(c, "firstName"),
                             "gender": _field(c, "gender"), "grade": _grade(c), "pets": pets})
        addr = root.find("address")
        address = None if addr is None else {k: _field(addr, k) for k in ("state", "county", "city")}
        row = {"id": _field(root, "id"), "lastName": _field(root, "lastName"), "district": _field(root, "district"),
               "parents": parents, "children": children or None, "address": address,
               "isRegistered": _registered(root)}
    except Misfit:
        return None, "malformed"
    return row, None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_xml_to_typed(spark, folder):
    df = pd.read_parquet(f"{data_dir(folder)}/feed_messages.parquet").drop_duplicates(
        subset=["topic", "partition", "offset"])
    want = {}
    for r in df[df.topic.isin(INTAKE)].to_dict("records"):
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8")
        want[(r["topic"], r["partition"], r["offset"])] = typed(text)
    fields = ["id", "lastName", "district", "parents", "children", "address", "isRegistered"]
    got = {}
    for r in feed.xml_to_typed(spark, data_dir(folder)).collect():
        row = None if r.reason else {f: norm(r[f]) for f in fields}
        got[(r.topic, r.partition, r.offset)] = (row, r.reason)
    bad = [k for k in want if got.get(k) != want[k]]
    assert not bad, (bad[:3], [got.get(k) for k in bad[:1]], [want[k] for k in bad[:1]])
    assert set(got) == set(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nest_documents(spark, folder):
    d = data_dir(folder)
    hh = pd.read_parquet(f"{d}/household_rows.parquet").drop_duplicates()
    members = pd.read_parquet(f"{d}/member_rows.parquet")
    pets = pd.read_parquet(f"{d}/pet_rows.parquet")
    latest = hh.sort_values("updated_at").groupby("family_id").tail(1)
    ties = hh.merge(latest[["family_id", "updated_at"]], on=["family_id", "updated_at"]).groupby("family_id").size()
    tied = set(ties[ties > 1].index)
    kids = members[members.role == "child"]
    pet_lists = {m: [{"givenName": p.given_name} for p in g.sort_values(["position", "pet_id"]).itertuples()]
                 for m, g in pets[pets.member_id.isin(kids.member_id)].groupby("member_id")}

    def none(v):
        return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v

    want = {}
    for h in latest.itertuples():
        fam = members[members.family_id == h.family_id].sort_values(["position", "member_id"])
        par = [{"familyName": none(m.family_name), "firstName": m.first_name}
               for m in fam[fam.role == "parent"].itertuples()] or None
        ch = [{"familyName": none(m.family_name), "firstName": m.first_name, "gender": none(m.gender),
               "grade": None if pd.isna(m.grade) else int(m.grade), "pets": pet_lists.get(m.member_id)}
              for m in fam[fam.role == "child"].itertuples()] or None
        loc = [none(h.state), none(h.county), none(h.city)]
        want[h.family_id] = {"lastName": h.last_name, "district": none(h.district), "parents": par, "children": ch,
                             "address": None if all(x is None for x in loc) else dict(zip(["state", "county", "city"], loc)),
                             "isRegistered": bool(h.is_registered)}
    got = {r.id: {k: norm(r[k]) for k in want[next(iter(want))]} for r in family.nest_documents(spark, d).collect()}
    assert set(got) == set(want)
    for k in want:
        if k in tied:
            continue
        assert got[k]["parents"] == want[k]["parents"] and got[k]["children"] == want[k]["children"], k
        assert {f: got[k][f] for f in ("lastName", "district", "address", "isRegistered")} == \
            {f: want[k][f] for f in ("lastName", "district", "address", "isRegistered")}, k
