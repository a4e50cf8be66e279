"""Personal data, secrets and quality rules against plain regular expressions.

All addresses, numbers and credentials here are made up for the test.
"""

import re
from collections import Counter

from pyspark.sql import functions as F

from docstream.llm import pii, quality, secret_scan

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = [
    "Mail a.b@c.de_x@y.org, host 10.0.0.1.2.3.4.5 or 1.2.3.999", "card 4111 1111 1111 1111, not 4111-1111-1111-1112",
    "\U0001f600 call +49 (30) 1234567 or +1 2 3", "a@b a@b.c. 0001.02.3.4 4111111111111111@x.yz", "+1 1.2.3.4 5550",
    "a." * 3000 + "@b.c", "1 " * 4000, None, ""]


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    luhn = sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(digits))) % 10
    return {"email": True, "ip": all(int(x) <= 255 for x in match.split(".") if x.isdigit()),
            "card": 16 <= len(digits) <= 19 and luhn == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_patterns(spark):
    docs = spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string").withColumn("spans", F.lit("taken"))
    found = pii.with_personal_data(docs.drop("spans"), pii.fit(docs))
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind in PERSONAL] for r in found.collect()}
    assert got == {i: [(k, *m.span()) for k, p in PERSONAL.items() for m in re.finditer(p, t or "") if _valid(k, m[0])]
                   for i, t in enumerate(TEXTS)}
    masked = {r.doc_id: r for r in pii.mask_personal_data(docs).collect()}
    assert masked[2].text == "\U0001f600 call [PHONE] or +1 2 3" and masked[2].spans == "taken"
    assert masked[4].text == "[PHONE]" and masked[7].text is None and masked[8].text == ""


def test_announced_numbers_are_added(spark):
    texts = ["phone: 555 123 4567 and a@b.cd"] * 30 + ["version 555 123 4567"] * 30
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    rows = pii.with_personal_data(docs, pii.fit(docs)).collect()
    assert all(("number" in [s.kind for s in r.spans]) == r.text.startswith("phone") for r in rows)
    assert pii.mask_personal_data(docs.where("false")).count() == 0


def test_classifier_tells_people_and_numbers_from_plain_ones(spark):
    personal = ["contact: Maria Lindt, maria@lindt.example", "write to Mr. Peter Novak or Dr. Anna Weiss",
                "phone (030) 123 4567, mail x@y.example", "address: 12 Long Oak Street", "Anschrift: Lindenstraße 14",
                "call 555 123 4567 now"]
    plain = ["serial 555 123 4567", "Saint Peter Church burnt down", "table 030 123 4567 and 7, 4, 9, 12, 3",
             "Johannes Kepler saw it", "isbn 978 3161 4841", "version 4111 1111 1111 1112"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate((personal + plain) * 20)], "doc_id long, text string")
    docs = docs.withColumn("_spans", F.lit("own")).withColumn("_row", F.lit(7))
    rows = pii.with_personal_data(docs, pii.fit(docs)).collect()
    found = {r.text: {r.text[s.start:s.end] for s in r.spans if s.kind not in PERSONAL} for r in rows}
    assert all(r._spans == "own" and r._row == 7 for r in rows)
    assert found == dict.fromkeys(plain, set()) | dict(zip(personal, [
        {"Maria Lindt"}, {"Peter Novak", "Anna Weiss"}, {"(030) 123 4567"}, {"12 Long Oak Street"},
        {"Lindenstraße 14"}, {"555 123 4567"}]))


def test_labelers_that_disagree_with_the_others_lose_their_say():
    patterns = [((1, 1, 1), 400), ((-1, -1, -1), 400), ((1, -1, 1), 200), ((-1, 1, -1), 200)]
    form, gazetteer, context = pii.reliabilities(patterns)
    assert form > 0.95 and context > 0.95 and 0.6 < gazetteer < 0.72


def test_secrets_are_scanned_once_and_found_on_all_paths(spark, tmp_path):
    texts = ["Api_Key = 'abc/def+1'", "token: short", "AKIA" + "A1" * 8, "\U0001f600 " + "0af" * 8, None,
             "Api_Key = 'abc/def+1'", "-----BEGIN RSA PRIVATE KEY-----"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    ledger = str(tmp_path)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan_versions(docs, ledger).collect()}
    assert got == {0: [("assign", 0, 20)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 2, 26)], 4: [],
                   5: [("assign", 0, 20)], 6: [("private_key", 0, 31)]}
    scanned = lambda: spark.read.parquet(ledger).count()
    assert scanned() == 6
    more = docs.union(spark.createDataFrame([(7, "new text"), (7, "new text")], docs.schema))
    assert secret_scan.scan_versions(more, ledger).count() == 9 and len(
        {r.blob for r in spark.read.parquet(ledger).collect()}) == 7
    assert secret_scan.scan_versions(docs.where("false"), ledger).count() == 0


def _measures(text):
    words, lines = (text or "").split(" "), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_ledger_and_policies(spark, sentence):
    good = sentence(80)
    texts = [good, sentence(49), "a b c " * 40, good.replace(" ", " # "), "a b a b a\n\na b a b a\n \nx", None, "", " ",
             "\U0001f600 " * 60, "word " * 20000]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").withColumn("failures", F.lit("own"))
    ledger = quality.rule_ledger(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    assert {i: tuple(r[k] for k in quality.MEASURES) for i, r in rows.items()} == dict(
        enumerate(map(_measures, texts)))
    assert rows[0].failures == 0 and rows[1].failures == quality.BITS["few_words"]
    assert rows[3].failures == quality.BITS["many_symbols"] | quality.BITS["word_length"] * (rows[3].word_chars < 3 * rows[3].n_words)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [(r.doc_id, r.failures) for r in kept.collect()] == [(0, "own")]
    table = {r.rule: (r.failed, r.only_this) for r in quality.ablations(ledger, "1").collect()}
    few = [r.n_words < 50 for r in rows.values()]
    again = [100 * r.n_repeat_words > 50 * r.n_words for r in rows.values()]
    assert table == {"few_words": (sum(few), sum(a and not b for a, b in zip(few, again))),
                     "repeated_words": (sum(again), sum(b and not a for a, b in zip(few, again)))}
    assert quality.rule_ledger(docs.where("false")).count() == 0
