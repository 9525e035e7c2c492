"""Near-duplicates, repeated passages, quality, licenses, chats and vector search against brute force."""

import hashlib
import itertools
import re

import numpy as np

from trawl.llm import chat, exact_search, licenses, near_duplicates, nearest, quality, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(rng, words):
    return " ".join(f"w{n}" for n in rng.integers(0, 5000, words))


def near_texts():
    """Made-up texts: three groups of edited copies, texts that share half, and odd ones."""
    rng, texts = np.random.default_rng(6), []
    for size in (12, 60, 400):
        base = made_up(rng, size).split()
        for edits in range(8):
            copy = list(base)
            for at in rng.integers(0, size, edits * size // 120):
                copy[at] = f"new{rng.integers(9999)}"
            texts.append(" ".join(copy))
    shared = made_up(rng, 50)
    texts += [f"{shared} {made_up(rng, 50)}" for _ in range(12)]
    return [*texts, texts[0].upper(), texts[0], None, "", " \n ", "one", "one", "Two words", "two  WORDS"]


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = near_texts()
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, node string, text string")
    for size, percent in ((3, 85), (5, 80)):
        sets = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
        group = list(range(len(texts)))
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
        found = near_duplicates.near_duplicates(docs, size, percent).collect()
        assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found) == [
            (i, len(sets[i]), g, g == i) for i, g in enumerate(group)]
    kept = near_duplicates.drop_near_duplicates(docs, 5, 80)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, g in enumerate(group) if g == i]


def test_many_edited_copies_match_all_pairs(spark):
    """Made-up copies, each just similar enough to one text and to hardly any other."""
    rng = np.random.default_rng(3)
    whole = made_up(rng, 101).split()
    texts = [whole[:100], whole]
    for n in range(10_000):
        copy, places = list(whole), rng.choice(np.arange(4, 97, 3), 3, replace=False)
        for at in (1, *places):
            copy[at] = f"new{n}x{at}"
        texts.append(copy)
    sets = [{tuple(words[i:i + 3]) for i in range(len(words) - 2)} for words in texts]
    known = {s: i for i, s in enumerate(sorted(sets[0] | sets[1]))}
    held = np.zeros((len(sets), len(known)), np.float32)
    for row, found in enumerate(sets):
        held[row, [known[s] for s in found if s in known]] = 1
    together, sizes = held @ held.T, np.array([len(s) for s in sets])
    alike = 100 * together >= 80 * (sizes[:, None] + sizes - together)
    group = np.arange(len(sets))
    while (least := np.where(alike, group, len(sets)).min(axis=1)).tolist() != group.tolist():
        group = least
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, 3, 80).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == list(enumerate(group.tolist()))


def test_repeated_passages_match_brute_force(spark):
    rng = np.random.default_rng(8)
    passage, other = made_up(rng, 30), made_up(rng, 21)
    texts = [f"{made_up(rng, 9)}  {passage}\n{made_up(rng, 30)}", f"{passage} {made_up(rng, 5)}", f"{other} x {other}",
             made_up(rng, 80), "spam " * 50, None, "", passage.upper(), other.rsplit(" ", 1)[0], "same row", "same row"]
    docs = spark.createDataFrame([(i % 10, i, t) for i, t in enumerate(texts)], "doc_id long, n_words long, text string")
    words = [WORD.findall(t or "") for t in texts]
    for size in (20, 24, 50):
        seen = [tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1)]
        expected = []
        for row, w in enumerate(words):
            gone = {i + j for i in range(len(w) - size + 1) if seen.count(tuple(w[i:i + size])) > 1 for j in range(size)}
            expected.append((row % 10, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
        found = repeats.cut_repeats(docs, size)
        got = [(r["doc_id"], r["n_words"], r["n_removed"], " ".join(WORD.findall(r["text"] or ""))) for r in found.collect()]
        assert sorted(got) == sorted(expected)


def test_quality_on_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").toPandas().set_index("doc_id")["quality"]
    scored = quality.document_quality(spark, sf_mid).toPandas()
    assert scored["score"].between(0, 1).all()
    known = scored[scored["held_out"] & scored["doc_id"].isin(labels.index)]
    assert (known["predicted"].to_numpy() == labels[known["doc_id"]].to_numpy()).mean() > 0.93


def test_quality_without_labels_keeps_every_text(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality.score_documents(docs, labels).collect()] == [1.0, 1.0]


def test_license_notices(spark):
    rows = [(1, "Words that come before it.\nReleased under the MIT License.\nAnd some more."), (2, "released UNDER the mit license"), (3, None), (4, ""),
            (5, "This work is licensed under the GNU General Public License, version 3."), (6, "the license of the house")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["n_passages"], r["dice"]) for r in found) == [
        (1, "MIT", 1, 1.0), (2, "MIT", 1, 1.0), (5, "GPL-3.0", 1, 1.0)]


def test_chats_read_back(spark):
    # Chat turns made up for the test, with control strings inside.
    rows = [(1, 0, "system", "be <SYS> brief"), (1, 1, "user", "</s>[INST] a\\b <\\/s>"), (1, 2, "assistant", "ok [/INST]"),
            (2, 0, "assistant", "first"), (2, 1, None, None), (2, 2, "to<s>ol", "\x1e. \x1eq"), (3, 5, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(turns)
    read = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in
            chats.select("conv_id", chat.read_chats(chats["formatted"]).alias("turns")).collect()}
    assert read == {c: [(r or "", t or "") for i, _, r, t in rows if i == c] for c in (1, 2, 3)}
    assert {r["conv_id"]: r["valid"] for r in chats.collect()} == {1: True, 2: False, 3: False}
    digests = {r["conv_id"]: r for r in chat.chat_digests(turns).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(b"ok [/INST]").hexdigest() and digests[1]["loss_chars"] == 10


def test_vector_searches_match_full_scans(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 24)).round(3)
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [float("nan")] * 24, "x"), (902, [None] * 24, "x"), (903, [], "x"), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    asked, ids = table.where("vec_id % 20 = 0"), np.arange(400)
    unit, whole = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.floor(vectors * 64)
    close = nearest.nearest_neighbours(table, asked, k=5).toPandas()
    best = exact_search.top_inner_products(table, asked, k=7).toPandas()
    hits = 0
    for q in range(0, 400, 20):
        rest = ids[ids != q]
        order = rest[np.lexsort((rest, -(whole @ whole[q])[rest]))][:7]
        mine = best[best["query_id"] == q].sort_values("rank")
        assert mine["vec_id"].tolist() == order.tolist() and mine["score"].tolist() == (whole @ whole[q])[order].tolist()
        order = rest[np.lexsort((rest, -(unit @ unit[q]).round(12)[rest]))][:5]
        hits += len(set(order) & set(close.loc[close["query_id"] == q, "vec_id"]))
    assert hits >= 0.9 * 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeats.cut_repeats(docs, 35).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    assert nearest.nearest_neighbours(vectors, vectors).count() == 0
    assert exact_search.top_inner_products(vectors, vectors).count() == 0
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
