"""The ready-made jobs on one small table of odd documents, against plain versions.

All addresses, numbers and credentials here are made up for the test.
"""

import hashlib
import random
import re
import string
import tracemalloc
import zlib
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docstream.llm import jobs, token_counts, tokens
from docstream.llm.tokens import Encoder

PERSONAL = ["phone: +49 30 1234567 1234567 99", "mail a.b@c.de, phone +49 30 1234567", "card 4111 1111 1111 1111 at 10.0.0.1",
            "tel. 555 123 4567"]
SECRETS = ["Api_Key = 'abc/def+1' token: short", "AKIA" + "A1" * 8 + " " + "0af" * 8]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    draw = random.Random(8)
    words = "KEDİ. alba, Bero cinta! DULO espa fono gira hulo it's #inta <jora> kelo".split()
    sentence = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = [None, "", " \n\t", "one", *PERSONAL, *SECRETS, sentence(60), sentence(60), sentence(9000), "x" * 30_000, "a b c\n" * 40]
    texts += [texts[10], texts[10] + " more"]
    rows = [(3 * i + 1, t, None if i % 4 == 0 else "tr", ["web", None, "book"][i % 3], len(t or ""), "clash") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string").write.parquet(
        f"{folder}/documents.parquet")
    return folder, {r[0]: r for r in rows}


def _by_id(rows):
    rows = rows.collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: r for r in rows}


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_jobs(spark, table, tokenizer):
    folder, docs = table
    plain = Tokenizer.from_file(tokenizer)
    ids = {i: plain.encode(r[1] or "", add_special_tokens=False).ids for i, r in docs.items()}
    files, start = _by_id(jobs.token_id_files(spark, folder)), 0
    for i in sorted(docs):
        assert (files[i].start, files[i].n_tokens, files[i].ids_crc32) == (start, len(ids[i]) + 1, _crc(ids[i] + [2]))
        start += len(ids[i]) + 1
    pieces = {(r.doc_id, r.piece): r for r in jobs.packed_sequences(spark, folder).collect()}
    room = {}
    for i in docs:
        whole = ids[i] + [0]
        for n, a in enumerate(range(0, len(whole), 2048)):
            r = pieces.pop((i, n))
            assert (r.start, r.length, r.ids_crc32) == (a, len(whole[a:a + 2048]), _crc(whole[a:a + 2048]))
            room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert not pieces
    for places in room.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [a for a, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048
    want = {}
    for i, (_, _, lang, source, *_) in docs.items():
        n, tokens = want.get((source, lang), (0, 0))
        want[source, lang] = (n + 1, tokens + len(ids[i]))
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in jobs.corpus_token_counts(spark, folder).collect()} == want


def _spans(text, patterns):
    return [(kind, *m.span()) for kind, (pattern, fits) in patterns.items() for m in re.finditer(pattern, text or "") if fits(m)]


def _digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def _luhn(digits):
    return sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def test_span_jobs(spark, table):
    folder, docs = table
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    personal = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
                "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
                "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    secret = {"assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) > 5),
              "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) > 19), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) > 23)}
    for job, patterns, key in ((jobs.personal_data, personal, None), (jobs.leaked_secrets, secret, lambda s: s[1])):
        got = _by_id(job(spark, folder))
        assert got.keys() == docs.keys()
        for i, row in got.items():
            base = _spans(docs[i][1], patterns)
            base = sorted(base, key=key) if key else base
            assert {k: row[f"n_{k}"] for k in patterns} == {k: sum(s[0] == k for s in base) for k in patterns}
            assert row.base_sha256 == _digest(base)
            assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(row.spans.split(","))


def test_verdict_and_group_jobs(spark, table):
    folder, docs = table
    groups = _by_id(jobs.similar_documents(spark, folder))
    copies = [i for i, r in docs.items() if r[1] in (docs[31][1], docs[31][1] + " more")]
    assert {i for i, r in groups.items() if not r.kept} == set(copies) - {31} and len(copies) == 3
    for i, row in _by_id(jobs.quality_verdicts(spark, folder)).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", docs[i][1] or "")
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words)) and not (row.base_failed and row.kept)
    for i, row in _by_id(jobs.document_languages(spark, folder)).items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= row.score <= 1
        assert row.lang_pred == ("tr" if re.search(r"[^\W\d_]", docs[i][1] or "") else "und")


def test_vectors_without_components(spark, tmp_path):
    rows = [(0, [1.0, 2.0]), (5, []), (100, []), (200, None), (7, [3.0, 0.5]), (7, [3.0, 0.5])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("tile", F.lit("clash")).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    got = sorted(map(tuple, jobs.nearest_vectors(spark, str(tmp_path)).collect()))
    assert [r for r in got if r[0] == 0] == [(0, 1, 7, 4 << 20), (0, 2, 7, 4 << 20)]


def test_half_written_batch_is_recovered(spark, tmp_path):
    path = str(tmp_path)
    changes = spark.createDataFrame([("web", "en", "v1", 2, 30)], "source string, lang string, tokenizer string, documents long, tokens long")
    broken = changes.withColumns({"is_marker": F.lit(False), "batch": F.lit("load"), "attempt": F.lit("0")})
    broken.write.partitionBy("is_marker", "batch", "attempt").mode("append").parquet(path)  # ended before its marker
    assert token_counts.token_totals(spark, path).count() == 0
    assert token_counts.commit_batch(changes, path, "load") and not token_counts.commit_batch(changes, path, "load")
    assert [tuple(r) for r in token_counts.token_totals(spark, path).collect()] == [("web", "en", "v1", 2, 30)]


def test_random_strings_encode_as_the_tokenizer_does(tokenizer):
    draw, letters = random.Random(1), "aAbéİıßſKΣσςǅŉ'’.,!-_…1٣̇́ \t\n #<|>日"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 9))) + draw.choice([" KEDİ.", " İ,", " a'b", "σΑΣ."]) for _ in range(20_000)]
    want = Tokenizer.from_file(tokenizer).encode_batch_fast(texts, add_special_tokens=False)
    assert Encoder(tokenizer).ids(texts) == [np.array(e.ids, "<u4").tobytes() for e in want]


def test_remembered_words_take_little_memory(tokenizer):
    words = ["".join(letters) for letters in islice(product(string.ascii_lowercase, repeat=4), 50_000)]
    encoder = Encoder(tokenizer)
    encoder.ids(["warm up"])
    held = lambda: tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        before = held()
        encoder.ids([" ".join(words)])
        assert held() - before < 64 * len(words)
    finally:
        tracemalloc.stop()


def test_forgotten_words_encode_the_same(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    draw = random.Random(2)
    texts = [" ".join(f"{draw.choice(['tea', 'Été', 'x' * 70, 'on'])}{draw.choice('abcdefghi')}{draw.choice(['', ',', '.)'])}"
                      for _ in range(12)) for _ in range(200)]
    want = Tokenizer.from_file(tokenizer).encode_batch_fast(texts, add_special_tokens=False)
    encoder = Encoder(tokenizer)
    got = [encoder.ids([text])[0] for text in texts]
    assert got == [np.array(e.ids, "<u4").tobytes() for e in want]
