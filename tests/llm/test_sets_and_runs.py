"""Near-duplicates by shingle sets, source divergence and periodic runs against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from storewatch.llm.divergence import skyband, source_divergence
from storewatch.llm.minhash import near_duplicate_sets
from storewatch.llm.periodic import collapse_runs, run_report
from tests.llm.rows import documents, empty, odd_texts, sentences


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def edited(text, seed, share):
    draw = random.Random(seed)
    return " ".join(w + "x" if draw.random() < share else w for w in text.split())


def test_sets_are_linked_as_all_pairs_are(spark):
    base = sentences(1, 300)
    texts = odd_texts() + [(100 + i, edited(base, i, 0.001 * i)) for i in range(60)] + [
        (200, "One two"), (201, "one  TWO"), (202, "a b c d e f g"), (203, "a b c d e f g h"), (204, "a b c d e f")]
    sets = [(i, shingles(t)) for i, t in texts]
    root = {s: s for _, s in sets if s}
    for a in list(root):
        for b in list(root):
            if 100 * len(a & b) >= 80 * len(a | b) and root[a] is not root[b]:
                old, new = root[a], root[b]
                root = {s: new if r == old else r for s, r in root.items()}
    least = {}
    for i, s in sets:
        if s and i is not None:
            least[root[s]] = min(i, least.get(root[s], i))
    wanted = sorted(((i, len(s), least.get(root[s]) if s else i) for i, s in sets), key=str)
    assert sorted(map(tuple, near_duplicate_sets(documents(spark, texts)).collect()), key=str) == wanted
    assert near_duplicate_sets(empty(spark)).count() == 0


def plain_divergence(rows, least_docs, top):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        each = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            p = each[s]
            pairs = [(-sum((p[t] - each[o][t]) ** 2 // each[o][t] for t in kept), o.encode()) for o in names - {s}]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept
                     if counts[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def test_divergence_matches_plain_sums(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None]),
             draw.choice([None, "", "Don't STOP 9 漢字", sentences(draw.randrange(40), draw.randrange(1, 90))]))
            for _ in range(150)] + [("xx", "alone", "rare words"), ("yy", "a", None), ("yy", "b", "12 34")]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "lang string, source string, text string, n long, term string")
    for top in (3, 200):
        assert sorted(map(tuple, source_divergence(docs, 3, top).collect())) == plain_divergence(rows, 3, top)
    assert source_divergence(empty(spark)).count() == 0


def test_skyband_keeps_what_fewer_than_top_others_dominate():
    draw = np.random.default_rng(2)
    n, whole, place = draw.integers(0, 30, 900), draw.integers(0, 30, 900), draw.permutation(900)
    beaten = [np.sum((n >= n[i]) & (whole <= whole[i]) & (place < place[i])) for i in range(900)]
    assert sorted(skyband(n, whole, place, 5)) == [i for i in range(900) if beaten[i] < 5]


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_scan_of_all_periods(spark):
    draw = random.Random(6)
    texts = [(i, t) for i, t in odd_texts() if not t or len(t) < 10**4]
    for i in range(300):
        words = []
        for _ in range(draw.randrange(5)):
            part = [draw.choice("abcd") for _ in range(draw.randrange(1, 9))]
            words += part * draw.randrange(8) + part[:draw.randrange(len(part))] + [draw.choice("xyz")] * draw.randrange(9)
        texts.append((1000 + i, "\n ".join(words)))
    docs = documents(spark, texts)
    for row in collapse_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = plain_runs(words)
        again = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert list(map(tuple, row["runs"])) == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert report[1]["n_runs"] == 0 and report[1]["start"] is None
    assert run_report(empty(spark)).count() == 0


def test_longest_run_and_digests(spark):
    docs = documents(spark, [(1, "x a a a a a a y b c b c b c b c")])
    row = run_report(docs).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 8, 8, 2, 4000)
    assert row["collapsed_sha256"] == hashlib.sha256(b"x a y b c").hexdigest()
