"""Spelling variants and the Merkle manifest against plain versions; the classifier on held-out texts."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docstream.llm import classifier, merkle, spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _variants(counts, times=10):
    forms, out = {}, {}
    for word, n in counts.items():
        near = [(-counts[w], w) for w in counts if _near(word, w)]
        best = min(near, default=(0, None))
        forms[word] = best[1] if best[1] and -best[0] >= times * n else None
        out[word] = (n, len(near), -best[0] if forms[word] else None)
    for word, (n, near, form_n) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n, near, form_n)
    return out


def test_variants_equal_comparing_all_words(spark):
    draw, counts = random.Random(3), {}
    for _ in range(12):
        word = "".join(draw.choice("abéÿ") for _ in range(draw.choice([1, 7, 9])))
        counts[word] = 5000
        for _ in range(25):  # edits of edits, many with repeated letters
            i, letter = draw.randrange(len(word) + 1), draw.choice("abéÿz")
            word = draw.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])
            counts.setdefault(word or "a", draw.choice([1, 3, 40, 500]))
    counts["x" * 50_000] = counts["x" * 49_999] = 2
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(words).collect()}
    assert got == _variants(counts)
    assert spelling.spelling_variants(words.where("false")).count() == 0


def test_words_are_counted_with_known_slips(spark, odd_docs):
    texts = ["Größere GRößere größere,abcdefgh1abcdefg", None, "", "short words only", "ÀÉÎÕÜÿ× ÀÉÎÕÜÿ× àbcdefg", "q" * 20_000] * 30
    rows = list(enumerate(texts))
    want = Counter()
    for i, text in rows:
        for run in "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "").split():
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    got = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string"), slip_every=31)
    assert dict(map(tuple, got.collect())) == {w: n for w, n in want.items() if n > 1 and len(w) > 6}
    assert spelling.word_counts(odd_docs.where("doc_id is null")).count() == 0
    assert {r.word for r in spelling.word_counts(odd_docs.withColumn("word", F.lit(1)), 4).collect()} >= {"word"}


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes, paths):
    """The root of ``nodes``; ``paths`` collects each one's siblings as (left, right) per level."""
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i, inside in enumerate(members):
            start = i - i % 3
            for leaf in inside:
                paths[leaf].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])))
        nodes = [_hash("".join(nodes[i:i + 3])) for i in runs]
        members = [sum(members[i:i + 3], []) for i in runs]
    return nodes[0]


def _manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: _hash("".join(map(field, (r["doc_id"], r["source"], r["lang"], r["n_chars"], text))))
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append(row)
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots, inner = {}, {}
    for source in ordered:
        sources[source].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        inner[source] = [[] for _ in sources[source]]
        subroots[source] = _tree([leaf(r, r["text"]) for r in sources[source]], inner[source])
    outer = [[] for _ in ordered]
    root, out = _tree([subroots[s] for s in ordered], outer), []
    for source, above in zip(ordered, outer):
        for row, path in zip(sources[source], inner[source]):
            node = leaf(row, row["received"])
            for left, right in path + above:
                node = _hash(left + node + right)
            out.append((row["doc_id"], leaf(row, row["text"]), subroots[source], root,
                        _hash("".join(left + right for left, right in path + above)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("depth", [1, 8])
def test_manifest_equals_one_plain_tree(spark, odd_docs, depth):
    sources = [None, "", "a", "É", "z"] + ["hot"] * 8
    rows = [(i, sources[i % 13] if i else "alone", None if i % 7 == 0 else "en", i if i % 5 else None, f"text\n{i % 9}" if i % 4 else None)
            for i in range(130)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("tree", F.lit("clash")).withColumn("node", F.lit(0))
    docs = docs.unionByName(odd_docs.select("*", F.lit(None).cast("long").alias("n_chars")).withColumns(
        {"tree": F.lit("x"), "node": F.lit(1)}).drop("piece"))
    received = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    want = _manifest([r.asDict() for r in docs.withColumn("received", received).collect()])
    got = merkle.prove(docs, received, depth)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert {r[-1] for r in want} == {True, False}
    assert merkle.prove(odd_docs.withColumn("n_chars", F.lit(None).cast("long")).where("doc_id = 3")).first().verified
    assert merkle.prove(docs.where("false")).count() == 0


def test_classifier_tells_held_out_texts_apart(spark, sentence, odd_docs, no_docs):
    rows = []
    for i in range(240):  # bad texts shout or repeat themselves
        good = sentence(40)
        rows.append((i, good, 1) if i % 3 else (i, good.upper() + "!!" if i % 2 else f"{good.split()[0]} " * 40, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = classifier.fit(docs, docs.where("doc_id < 160").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in classifier.score(docs, weights).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 160)
    odd = classifier.score(odd_docs.withColumn("score", F.lit(7)), weights).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert len({r.score for r in odd if r.doc_id < 3}) == 1  # texts without words
    labels = odd_docs.select("doc_id", F.when(F.col("doc_id") > 3, 1).alias("label"))
    assert classifier.fit(odd_docs, labels).any()
    untrained = classifier.fit(no_docs, labels.where("false"))
    assert not untrained.any() and classifier.score(odd_docs, untrained).first().score == 0.5
