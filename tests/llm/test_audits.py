"""Token counts, whitening and source differences against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import divergence, token_counts, whitening
from eventlens.llm.piece_transducer import read_model

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(1, 8))) for _ in range(60)] + ["é", "日本", "STRASSE", "ß", "x-y", "it's"]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def library():
    sentencepiece = pytest.importorskip("sentencepiece")
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def test_chunked_counts_equal_the_library(spark, library):
    odd = [None, "", " ", "  \n\n\t  ", "<s> </s> <unk>", "▁▁ ▁", "x" * 700, "ab" * 900, " " * 900, "\U00013080" * 300, "日本語" * 200, "\r\n" * 90,
           "é" * 500 + "\x00" + prose(90), "👩‍👩‍👧" * 60, "0123456789" * 80, prose(20_000)]
    rows = [(i, t, i) for i, t in enumerate(odd + [prose(rng.randint(1, 400)) for _ in range(40)])] + [(None, prose(300), 1), (3, prose(200), 1), (20, odd[-1], 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    want = sorted((str(i), len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows)
    for chunk, overlap in ((60, 8), (200, 40), (16_384, 128)):
        got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, read_model(), chunk, overlap).collect())
        assert got == want
    assert token_counts.count_tokens(docs.limit(0), read_model()).count() == 0


def test_whitened_components(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((400, 20)) * np.linspace(3, 1, 20)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(1, x[1].tolist(), None), (None, x[2].tolist(), "b")]
    odd = [(900, None, "a"), (901, [1.0] * 19 + [None], "a"), (902, [math.nan] * 20, "a"), (903, [math.inf] * 20, "a"), (904, [], "a"), (905, [1.0] * 3, "a")]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, component string")
    found = whitening.whiten(vectors, components=6, offset=1_000_000).toPandas()

    whole = np.floor(64 * np.float32([v for _, v, _ in rows]).astype(float)).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    centred = (n * whole - sums) / n
    value, vector = np.linalg.eigh(centred.T @ centred / n)
    value, vector = value[::-1], vector[:, ::-1]
    assert len(found) == 6 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    deviation = {str(i): int(d) for (i, _, _), d in zip(rows, ((n * whole - sums) ** 2).sum(axis=1))}
    for k, part in found.groupby("component"):
        assert np.allclose(part["explained"], value[k - 1] / value.sum(), rtol=1e-12)
        want = sorted(np.abs(centred @ vector[:, k - 1] / np.sqrt(value[k - 1])))
        assert np.allclose(sorted(part["whitened"].abs()), want, atol=1e-9)
        assert {str(int(i)) if i == i else "None": int(d) for i, d in zip(part["vec_id"], part["deviation"])} == deviation


def test_whitening_without_variance_gives_no_rows(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id bigint, embedding array<double>")
    for rows in (vectors.limit(0), vectors.limit(1), vectors, vectors.selectExpr("vec_id", "cast(null as array<double>) embedding")):
        assert whitening.whiten(rows).count() == 0
    line = spark.createDataFrame([(i, [1.0 * i, 2.0 * i, 0.0]) for i in range(5)], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(line).select("component").distinct().count() == 1


def test_components_beyond_the_first_block_are_certified():
    r = np.random.default_rng(5)
    basis = np.linalg.qr(r.standard_normal((200, 200)))[0]
    covariance = basis * np.linspace(2, 1, 200) @ basis.T
    passes = []
    value, vector = whitening.leading_components(lambda block: passes.append(1) or covariance @ block, 200, 10)
    assert np.allclose(value, np.linspace(2, 1, 200)[:10], rtol=1e-12) and np.allclose(np.abs(basis[:, :10].T @ vector), np.eye(10), atol=1e-9)
    assert len(passes) > 1


def test_terms_of_a_long_text_stay_whole(monkeypatch):
    text = (prose(500) + " 12 " + "y" * 400).encode()
    whole = list(divergence.terms(text))
    monkeypatch.setattr(divergence, "SEGMENT", 50)
    parts = list(divergence.terms(text))
    assert len(parts) > 10 and sum(parts, []) == whole[0]


def plain_divergence(rows, least, top):
    """The same report from dictionaries."""
    docs = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for lang, source, text in rows]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(w for d in docs if d[0] == lang for w in set(d[2]))
        kept = {w for w, n in held.items() if n >= least}
        uses = {s: Counter(w for d in docs if d[:2] == (lang, s) for w in d[2] if w in kept) for s in {d[1] for d in docs if d[0] == lang}}

        def shares(found):
            return {w: 1 + 10 ** 9 * (found[w] + 2) // (sum(found.values()) + 2 * len(kept)) for w in kept}

        q, p = shares(sum(uses.values(), Counter())), {s: shares(found) for s, found in uses.items()}

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for s in uses:
            for part, items in (("pair", [(-sum(apart(p[s][w], p[o][w]) for w in kept), o.encode()) for o in uses if o != s]),
                                ("term", sorted((-apart(p[s][w], q[w]), w.encode()) for w in kept if uses[s][w] and p[s][w] > q[w])[:top])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(sorted(items), 1)]
    return sorted(out)


def test_source_differences(spark, monkeypatch):
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "c", None, "Z"]), rng.choice([prose(30), prose(30).upper(), "", None]))
            for _ in range(150)] + [("fr", "a", "un"), ("fr", "b", None), ("en", "silent", "12 34"), ("en", "long", "ab1" * 3000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, value int").repartition(5)
    monkeypatch.setattr(divergence, "BLOCK", 7)
    want = plain_divergence(rows, 10, 5)
    for bits in (64, 4):  # with 4 bits nearly every term shares its digest
        assert sorted(tuple(r) for r in divergence.divergence(docs, 10, 5, bits).collect()) == want
    assert {r[2] for r in want} == {"pair", "term"}
    assert divergence.divergence(docs.limit(0)).count() == 0
