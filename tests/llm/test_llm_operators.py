"""The document operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import (id_planes, lattice, line_dedup, minhash, mixing, piece_transducer, repeats, toxicity,
                           version_sketch, web_archive)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, n_lines int, part string"
random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(1, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Prose, copies, near copies, shared lines and odd texts."""
    base, shared = prose(120), "A line of more than twenty letters that many hold"
    near = base.split()
    near[60] = "changed"
    rows = [(i, prose(random.randint(1, 150))) for i in range(10, 30)]
    rows += [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, "   \n\t"), (7, "x" * 30_000), (8, "é▁ ñ  日本 \r\n b"), (9, "one")]
    rows += [(i, f"{prose(20)}\n  {shared.upper() if i % 2 else shared}\t\n{prose(9)}") for i in range(40, 46)]
    return rows + [(None, prose(30)), (1, base), (46, base[:300] + prose(5))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, random.choice(["en", "de", None]), random.choice(["a", "a", "b", None]), None, 0.5, 1, "x") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_stay_in_the_largest_document(docs, rows, nothing):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    held = defaultdict(set)
    for i, t in rows:
        for line in t.split("\n"):
            held[key(line)].add(i)
    want = []
    for i, t in rows:
        kept = [x for x in t.split("\n") if len(key(x)) < 20 or len(held[key(x)]) < 3 or i == max(d for d in held[key(x)] if d is not None)]
        want.append((str(i), len(t.split("\n")), len(t.split("\n")) - len(kept), "\n".join(kept)))
    got = [(str(r.row.doc_id), r.n_lines, r.n_dropped, r.row.text or "") for r in line_dedup.drop_shared_lines(docs).collect()]
    assert sorted(got) == sorted(want) and any(w[2] for w in want)
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_near_duplicates_equal_all_pairs(docs, rows, nothing):
    sets = defaultdict(list)
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t.translate({c: c + 32 for c in range(65, 91)}))
        if i is not None and w:
            sets[i].append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))})
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if any(100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect() if r.doc_id in sets}
    assert got == root and root[3] == 1
    assert minhash.near_duplicates(nothing).count() == 0


def test_anchors_of_long_texts_stand_for_every_string(monkeypatch):
    data = "".join(random.choices("ab", k=3000)).encode()
    whole = repeats.anchors(data)
    monkeypatch.setattr(repeats, "BLOCK", 700)
    parts = repeats.anchors(data)
    assert len(parts[0]) > len(whole[0])

    def of_each(found):
        return [h for h, a, z in zip(*(f.tolist() for f in found)) for _ in range(a, z + 1)]
    assert of_each(parts) == of_each(whole) and len(of_each(parts)) == 2951


def test_sketch_fills_every_bin():
    for n in (1, 3, 200):
        assert minhash.sketch(np.arange(n, dtype=np.uint64)).max() < minhash.EMPTY


def test_repeated_passages_equal_a_scan_of_all_strings(docs, rows, nothing):
    last = repeats.LAST
    first: dict[bytes, int] = {}
    for i, t in rows:
        b = t.encode()
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(last if i is None else i, first.get(b[k:k + 50], last))
    want = []
    for i, t in rows:
        b, gone = t.encode(), set()
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < (last if i is None else i):
                gone.update(range(k, k + 50))
        want.append((str(i), bytes(x for k, x in enumerate(b) if k not in gone)))
    for crowd in (2_000, 1):
        got = [(str(r.doc_id), bytes(r.kept)) for r in repeats.remove_repeats(docs, crowd).collect()]
        assert sorted(got) == sorted(want)
    assert repeats.remove_repeats(nothing).count() == 0


def test_passages_go_from_every_place_of_an_equal_stretch(spark):
    # made-up texts: the later document holds the passage twice, both times between the same words
    passage = "the passage that both of these documents hold, word for word"
    before, after = "0123456789 abcdefghij klmnopqrst uvwxyz", "ZYXWVU TSRQPONMLK JIHGFEDCBA 9876543210"
    texts = [(1, before + passage + after), (2, (before[::-1] + passage + after[::-1]) * 2)]
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert kept == {1: texts[0][1], 2: (before[::-1] + after[::-1]) * 2}


def test_only_stretches_that_may_share_a_string_are_compared():
    # made-up texts: all hold the anchor in words of their own, and two hold more than that
    middle, more = "~" * 16, "0123456789abcdefghijklmnopqrstuvwxyz"
    found = [repeats.stretches(f"{prose(30)}{middle}{more if i < 2 else ''}{prose(30)}".encode()) for i in range(40)]
    x = repeats.Stretches(*map(np.concatenate, zip(*found)))
    place = np.repeat(np.arange(40), [len(f.same) for f in found])
    packed = {"anchor": (x.anchor >> np.uint64(32)).astype(np.uint32), "same": x.same, "left": x.left, "right": x.right, "place": place}
    group = pd.DataFrame({"bucket": [0]} | {name: [repeats.in_planes(c)] for name, c in packed.items()})
    met = repeats.met_elsewhere(group, 2_000)
    assert {0, 1} <= set(met["place"]) and len(met) < 20


def test_maximal_repeats_list_all_occurrences():
    found = {(n, tuple(sorted(zip(p.tolist(), s.tolist())))) for n, p, s in repeats.maximal_repeats([b"xabcdey", b"zabcdez", b"abcde"], 4)}
    assert (5, ((0, 1), (1, 1), (2, 0))) in found


def test_version_likeness_equals_set_likeness(docs, rows, nothing):
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1].encode()))
    want = []
    for k, (i, t) in enumerate(ordered):
        after = ordered[(k + 1) % len(ordered)][1]
        edited = t[:len(t) - len(t) // 4] + after[:len(t) // 4]
        a, b = (set(version_sketch.passages(x).tolist()) for x in (t, edited))
        want.append((str(i), hashlib.sha256(edited.encode()).hexdigest(), round(len(a & b) / len(a | b), 9) if a | b else 1.0))
    out = version_sketch.compare_versions(docs).collect()
    assert sorted((str(r.doc_id), r.edited_sha256, round(r.near_edited, 9)) for r in out) == sorted(want)
    assert len({r.fingerprint for r in out if r.doc_id in (1, 2)}) == 1
    assert version_sketch.compare_versions(nothing).count() == 0


def test_documents_without_ids_are_all_compared(spark):
    out = version_sketch.compare_versions(spark.createDataFrame([(None, "b" * 8), (None, "a" * 8)], "doc_id bigint, text string")).collect()
    assert {r.edited_sha256 for r in out} == {hashlib.sha256(t.encode()).hexdigest() for t in ("aaaaaabb", "bbbbbbaa")}


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_give_back_every_id(spark, docs, rows, nothing, bits):
    from tokenizers import Tokenizer

    from eventlens.llm.shared_files import new_folder

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        file = f.read()
    tokenizer, folder = Tokenizer.from_str(file), new_folder(spark, "ids")
    want = []
    for i, t in rows:
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4")
        want.append((str(i), len(ids), zlib.crc32(ids.tobytes())))
    got = id_planes.read_ids(id_planes.write_ids(docs, file, folder, bits=bits), folder).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    starts = sorted((r.start, r.n_tokens) for r in got)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
    folder = new_folder(spark, "ids")
    assert id_planes.read_ids(id_planes.write_ids(nothing, file, folder), folder).count() == 0


def test_piece_paths_equal_the_library(docs, rows, nothing):
    import sentencepiece

    model = piece_transducer.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_transducer.encode_texts(docs, model)
    got = encoded.collect()
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(i), library.encode(t)) for i, t in rows)
    assert all(r.decoded_same for r in got)
    back = piece_transducer.decode_ids(encoded, model).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(i), t.replace("▁", " ")) for i, t in rows)
    assert piece_transducer.encode_texts(nothing, model).count() == 0


def test_toxicity_reads_clauses_and_learns_terms(spark, nothing):
    find = toxicity.Model().automaton()
    plain, aimed, negated, said = (sum(toxicity.clause_weights(t, find)) for t in (
        "what an idiot", "you are an idiot", "he is not an idiot", "someone said idiot"))
    assert aimed > plain > negated and plain > said
    threat, at_you, not_you, later = (sum(toxicity.clause_weights(t, find)) for t in (
        "i will kill", "i will kill you", "i will never kill you", "i will kill. you"))
    assert at_you > threat == later and at_you > not_you
    assert len(toxicity.clause_weights("what an idiot " * 60_000 + "\n" + "idiot.\n" * 60_000, find)) == 60_001
    # made-up labelled texts in which the invented word "blorg" marks the toxic ones
    toxic = [(i, prose(20) + (" blorgish " if i % 3 == 0 else " ") + prose(20), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(toxic, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 200"), table)
    out = table.where("doc_id >= 200").select("toxic", toxicity.score("text", model).alias("s")).collect()
    assert all((r.s >= 0.7) == bool(r.toxic) for r in out)
    said = [(f"{prose(9)} {'grulp ' + w if y else w} {prose(9)}", y) for y in (0, 0, 1) for w in ("you all", "them") for _ in range(40)]
    insults, threats = toxicity.learn_terms(*zip(*said))  # the invented "grulp" is always said to someone
    assert [t[:4] for t in threats] == ["grul"] and not insults
    assert toxicity.fit(nothing, table).insults and nothing.select(toxicity.score("text", model)).count() == 0


def test_topics_are_learned_from_every_document(spark):
    # made-up texts: one document among thousands has a language of its own, and its id comes last by hash
    ids = spark.range(4500).withColumnRenamed("id", "doc_id")
    rare = ids.orderBy(F.xxhash64("doc_id").desc()).first()[0]
    texts = [(i, "xx" if i == rare else "en", "a", "only here" if i == rare else prose(5)) for i in range(4500)]
    learned = mixing.learn_topics(mixing.counted_words(spark.createDataFrame(texts, "doc_id bigint, lang string, source string, text string")), 4)
    english = pa.array([text for _, lang, _, text in texts if lang == "en"])
    assert np.allclose(learned.means["en"], mixing.unit(np.log1p(mixing.word_counts(english))).mean(axis=0), atol=1e-6)
    assert abs(np.linalg.norm(learned.means["xx"]) - 1) < 1e-6 and len(learned.centres) == 4


def test_raked_weights_meet_every_target(spark, docs, nothing):
    cells = [(s, g, t, random.randint(10, 99), hash((s, g, t))) for s in "ab" for g in ("en", "de") for t in "01"]
    goals = [("source", "a", 0.3), ("source", "b", 0.7), ("lang", "en", 0.6), ("lang", "de", 0.4), ("topic", "0", 0.5), ("topic", "1", 0.5)]
    raked = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens bigint, cell bigint"),
                        spark.createDataFrame(goals, "margin string, value string, share double")).toPandas()
    for margin, value, share in goals:
        assert abs(raked[raked[margin] == value].weight.sum() - share) < 0.01
    out = mixing.sample(docs).toPandas()
    assert len(out) == docs.count() and out["probability"].between(0, 1).all() and out["sampled"].any()
    assert mixing.sample(nothing).count() == 0


def test_raking_goes_on_until_targets_are_met_and_tells_what_is_missed(spark):
    tied = [("a", "en", "0", 98, 1), ("a", "de", "0", 2, 2), ("b", "en", "0", 2, 3), ("b", "de", "0", 98, 4)]
    goals = spark.createDataFrame([("source", "a", 0.5), ("source", "b", 0.5), ("lang", "en", 0.6), ("lang", "de", 0.4), ("topic", "0", 1.0)],
                                  "margin string, value string, share double")
    schema = "source string, lang string, topic string, tokens bigint, cell bigint"
    raked = mixing.rake(spark.createDataFrame(tied, schema), goals).toPandas()
    assert abs(raked[raked["source"] == "a"].weight.sum() - 0.5) < 1e-3 and abs(raked[raked["lang"] == "en"].weight.sum() - 0.6) < 1e-3
    assert raked["missed"].max() < 2e-3
    never = mixing.rake(spark.createDataFrame([tied[0], tied[3]], schema), goals).toPandas()  # each source has one language only
    assert never["missed"].max() > 0.1


def test_a_stray_source_is_repeated_and_thins_out_nothing(spark):
    import corpus_pipeline

    # made-up documents: one source has a single short text
    texts = [(i, prose(40), "en", "abc"[i % 3], None, 0.5, 1, "x") for i in range(600)] + [(600, "stray", "en", "d", None, 0.5, 1, "x")]
    table = spark.createDataFrame(texts, SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, table, "")
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == table.columns and n["d"] > 1 and all(n[s] > 160 for s in "abc")


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((60, 16))
    x = np.concatenate([x, x[:20] + rng.standard_normal((20, 16)) * 0.2, np.repeat(x[:3], 40, axis=0)])
    n = len(x)
    rows = [(i if i < 80 else i + 100, v.tolist(), i % 2 if i < 60 else (i - 60) % 2) for i, v in enumerate(x)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 0), (103, x[0].tolist(), None), (104, [None] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").withColumn("copies", F.lit("x"))).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    reached = linked | np.eye(n, dtype=bool)
    for _ in range(8):
        reached = reached.astype(int) @ reached.astype(int) > 0
    assert [got[r[0]] for r in rows] == [(int(k), rows[int(first)][0]) for k, first in zip(linked.sum(axis=1), reached.argmax(axis=1))]
    assert lattice.similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
    assert all(got[i] == (0, i) for i in range(100, 105))


def test_archives_give_back_every_page_in_order(spark):
    from eventlens.llm.shared_files import new_folder

    pages = [(1, "http://b.example/x", "<p>é</p>"), (2, "http://a.example/", "<p>é</p>"), (3, None, None), (4, "http://a.example/", ""), (None, "u v", "z")]
    folder = new_folder(spark, "archives")
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    out = web_archive.capture_history(web_archive.capture_runs(web_archive.write_archives(table, folder), folder)).collect()
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in out} == {
        1: ("response", None, 9), 2: ("revisit", 1, 9), 3: ("response", None, 0), 4: ("revisit", 3, 0), None: ("response", None, 1)}
    assert [(r.url_key, r.captured) for r in out] == sorted((r.url_key, r.captured) for r in out)


def test_loser_tree_merges_any_runs():
    for _ in range(200):
        runs = [sorted((random.choice("abc"), "t", random.randrange(9)) for _ in range(random.randrange(6))) for _ in range(random.randrange(8))]
        assert list(web_archive.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs):
    import corpus_pipeline

    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {1, 4, 5, None} <= ids and not {2, 3} & ids
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert lines.columns == docs.columns and lines.where(F.col("n_chars") != F.char_length("text")).count() == 0
