"""Passages, near-duplicates and benchmark leaks against brute force."""

import hashlib
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import xxhash

from storewatch.llm.decontaminate import contaminated, remove_contaminated
from storewatch.llm.repeats import LENGTH, earlier_passages, remove_repeats
from storewatch.llm.simhash import bucket_links, drop_near_duplicates, near_duplicates
from storewatch.session import checkpoint_root
from tests.llm.rows import documents, empty, odd_texts, sentences


def passages():
    shared = sentences(1, 40)
    return odd_texts() + [
        (20, shared), (21, sentences(2, 30) + "\n" + shared + sentences(3, 9)),
        (22, shared[:LENGTH - 1]), (23, shared[7:7 + LENGTH] + "!"), (24, "x" + shared[::2]),
        (25, shared.replace("river", "lake")), (26, "ab" * 80), (27, "ba" * 60 + shared[30:90])]


def test_repeats_match_a_scan_of_all_strings(spark):
    texts = passages()
    first = {}
    for doc_id, text in texts:
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1 if doc_id is not None else 0):
            part = data[i:i + LENGTH]
            first[part] = min(first.get(part, doc_id), doc_id)
    wanted = []
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - LENGTH + 1 if doc_id is not None else 0):
            if first[data[i:i + LENGTH]] < doc_id:
                gone[i:i + LENGTH] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\x01+", gone.tobytes()))
        wanted.append((doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
    got = [(*r[:5], bytes(r[5])) for r in remove_repeats(documents(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert remove_repeats(empty(spark)).count() == 0


def test_copies_of_a_row_do_not_multiply_its_places(spark):
    text = sentences(4, 30)

    def places(copies):
        docs = documents(spark, [(1, text)] + [(2, text[9:] + "!")] * copies).selectExpr("*", "xxhash64(text) AS text_id")
        return [sorted(r.places) for r in earlier_passages(docs).collect()]

    assert places(1) == places(12) != []


def test_positions_and_texts_are_not_sorted_and_passing_tables_go(spark):
    root = Path(urlparse(checkpoint_root(spark)).path)
    before = set(root.iterdir())
    kept = remove_repeats(documents(spark, passages()))
    assert {p.name.split("-")[1] for p in set(root.iterdir()) - before} == {"groups"}
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = sentences(11, 400)
    texts = odd_texts() + [(30 + i, base + f" tail{i}" * (i % 3)) for i in range(12)] + [(50, "One TWO"), (51, "one two")]
    prints = [(i, plain_fingerprint(t)) for i, t in texts]
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for i, p in prints:
        if i is not None:
            least[group[p]] = min(i, least.get(group[p], i))
    wanted = sorted(((i, p, least[group[p]]) for i, p in prints), key=str)
    docs = documents(spark, texts)
    got = sorted(((r["doc_id"], r["print"] % 2**64, r["component_id"])
                  for r in near_duplicates(docs).collect()), key=str)
    assert got == wanted
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(least.values()))
    assert near_duplicates(empty(spark)).count() == 0


def test_dealt_fingerprints_are_not_broadcast(spark):
    """Their file is small, but each is dealt into 28 buckets."""
    docs = documents(spark, [(i, sentences(i % 6000, 12)) for i in range(6100)])
    limits = {"spark.sql.autoBroadcastJoinThreshold": "200k", "spark.sql.maxBroadcastTableSize": "4m"}
    before = {name: spark.conf.get(name) for name in limits}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
        kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 6100 and all(found[i] == found[i - 6000] for i in range(6000, 6100))
    assert kept == set(found.values())


def test_bucket_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(3)
    prints = np.unique(draw.integers(0, 2**9, 150, dtype=np.uint64))

    def parts(links):
        root = list(range(len(prints)))
        for _ in root:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    pairs = [(a, b) for a in range(len(prints)) for b in range(a)
             if int(prints[a] ^ prints[b]).bit_count() <= 2]
    links = bucket_links(prints)
    assert parts(links) == parts(pairs)
    assert len(links) == len(prints) - len(set(parts(pairs)))


def test_leaks_are_found_inside_long_texts(spark):
    items = [(100 + i, sentences(200 + i, 14 + 3 * i)) for i in range(8)]
    words = items[3][1].split()
    texts = odd_texts() + [
        (60, sentences(60, 5000) + " " + items[0][1] + "\n" + sentences(61, 5000)),
        (61, items[3][1].upper()),
        (62, " ".join(words[:-3])),                       # lacks few shingles
        (63, " ".join(words[: len(words) // 2])),         # lacks half of them
        (64, sentences(64, 300))]
    table = spark.createDataFrame([*items, (None, "a b c d e f"), (200, None), (201, "too short")],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in contaminated(docs, table).collect()}
    assert set(found) == {(60, 100), (61, 103), (62, 103)}
    assert found[60, 100] == 1 and 0.8 <= found[62, 103] < 1
    clean = remove_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert clean.count() == len(texts) - 3
    assert contaminated(docs, table.where("false")).count() == 0
    assert contaminated(empty(spark), table).count() == 0


def test_items_shorter_than_a_shingle_are_found_word_for_word(spark):
    table = spark.createDataFrame([(1, "Zanzibar"), (2, "purple  whale sings loud"), (3, " "), (4, "one two three four five")],
                                  "item_id long, text string")
    docs = documents(spark, [(1, None), (2, "In zanzibar a purple whale\nsings loud"), (3, "whale purple sings loud"),
                             (4, "purple whale"), (5, "so one two three four five zanzibar")])
    found = contaminated(docs, table).select("doc_id", "item_id", "n_shingles", "n_found").collect()
    assert sorted(map(tuple, found)) == [(2, 1, 1, 1), (2, 2, 1, 1), (5, 1, 1, 1), (5, 4, 1, 1)]
