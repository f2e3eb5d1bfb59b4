"""Fingerprints, vector codes and spelling variants against brute force, on made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm import simhash, spelling, vector_codes

random.seed(5)
WORDS = [f"Word{i}" for i in range(300)]


def changed(text, n):
    words = text.split(" ")
    for _ in range(n):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Many near copies of one text, others apart, and null, empty, long and repeated rows."""
    base = " ".join(random.choice(WORDS) for _ in range(120))
    rows = [(i, changed(base, i % 3)) for i in range(100, 500)]
    rows += [(i, " ".join(random.choice(WORDS) for _ in range(i % 40))) for i in range(500, 700)]
    rows += [(3, None), (2, " \t"), (1, "one TWO"), (9, "ONE\ntwo"), (9, base), (9, base), (None, base),
             (None, None), (8, "x" * 200_000), (7, " ".join(WORDS * 100))]
    return rows


def fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    runs = [b" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("paired", [simhash.PAIRED, 1])
def test_near_copies_match_brute_force(spark, texts, monkeypatch, paired):
    """With ``paired`` 1 every group counts as large and lists no pairs."""
    monkeypatch.setattr(simhash, "PAIRED", paired)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in texts],
                                 "doc_id long, text string, bits string, _key int")
    known = {t: fingerprint(t) for _, t in texts}
    prints = sorted({known[t] for i, t in texts if i is not None})
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    least = {}
    for i, t in texts:
        if i is not None:
            g = group[known[t]]
            least[g] = min(i, least.get(g, i))
    want = Counter((i, f"{known[t]:016x}", None if i is None else least[group[known[t]]]) for i, t in texts)
    assert Counter(tuple(r) for r in simhash.near_copies(docs).collect()) == want
    assert len(set(least.values())) < len(prints)  # some different fingerprints link


def codes_by_hand(rows):
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0], r[1]))
    parts = np.floor(np.array([r[1] for r in rows]) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = parts[:16].copy()
    nearest = lambda: (((parts[:, None] - books) ** 2).sum(axis=3)).transpose(0, 2, 1)
    for _ in range(6):
        index = nearest().argmin(axis=2)
        for p in range(8):
            for e in set(index[:, p]):
                mine = parts[index[:, p] == e, p]
                books[e, p] = mine.sum(axis=0) // len(mine)
    far = nearest()
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).ravel())).encode()).hexdigest()
    errors = far.min(axis=2).sum(axis=1)
    labels = Counter()
    for r, e in zip(rows, errors):
        labels[r[2]] += int(e)
    return Counter((r[0], "".join(f"{c:02x}" for c in i), int(e), labels[r[2]], digest)
                   for r, i, e in zip(rows, far.argmin(axis=2), errors))


@pytest.mark.parametrize("count", [400, 5])
def test_vector_codes_match_brute_force(spark, count):
    rng = np.random.default_rng(3)
    rows = [(i, np.round(rng.standard_normal(16), 1).tolist(), None if i % 5 == 0 else i % 3)
            for i in range(10, 10 + count)]
    rows += [rows[2], (11, [0.5] * 16, 1), (None, [0.25] * 16, 2)]
    odd = [(1, None, 1), (2, [], 1), (3, [float("nan")] * 16, 1), (4, [None] * 16, 1), (100_000, [1.0] * 8, 1),
           (5, [float("inf")] * 16, 1), (6, [1e30] * 16, 1), (7, [1.0] * 9, 1)]
    schema = "vec_id long, embedding array<double>, label int, code string, _key int"
    frame = lambda found: spark.createDataFrame([(*r, "clash", 1) for r in found], schema)
    got = vector_codes.compress(frame(rows + odd).repartition(7)).collect()
    assert Counter(tuple(r) for r in got) == codes_by_hand(rows)
    assert vector_codes.compress(frame(odd[:1])).count() == 0


def test_nearest_entries_keep_ties():
    parts = np.array([[0, 0], [5, 5], [-3, 4]])
    entries = np.array([[1, 1], [-1, 1], [1, -1], [5, 5], [5, 5]])
    index, distance = vector_codes.nearest_entries(parts, entries)
    assert index.tolist() == [0, 3, 1] and distance.tolist() == [2, 0, 13]


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


@pytest.mark.parametrize("block", [spelling.BLOCK, 40])
def test_spelling_groups_match_brute_force(spark, monkeypatch, block):
    """Small blocks also divide the words that share a half."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    bag = [("".join(random.choice("abÀ") for _ in range(random.randint(3, 8)))) for _ in range(700)]
    bag += ["colour"] * 30 + ["color"] * 12 + ["colours"] * 5 + ["Colr"] * 9 + ["coluor"] * 4 + ["y" * 3000] * 3
    random.shuffle(bag)
    texts = ["1".join(bag[k:k + 50]) for k in range(0, len(bag), 50)] + [None, "", "?!", bag[0], bag[0]]
    count = Counter(w.translate({c: c + 32 for c in range(65, 91)})
                    for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    form, want = {}, {}
    for w, n in count.items():
        others = [v for v in count if near(v, w)]
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * n else None
        want[w] = [form[w], None, n, len(others), count.get(form[w])]
    for w in want:
        root = w
        while form[root]:
            root = form[root]
        want[w][1] = root
    assert want["color"][:2] == ["colour", "colour"] and any(v[0] != v[1] for v in want.values() if v[0])
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.group_spellings(docs).collect()}
    assert got == want
    assert spelling.group_spellings(docs.limit(0)).count() == 0
