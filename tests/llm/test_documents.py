"""Document operators on small made-up rows, against brute force or exact round trips."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import exact_dedup, jaccard_join, language_model, mixing, packing, personal_data
from tessera.llm import quality, sharding
from tests.compare import assert_same_rows

SCHEMA = "doc_id long, text string, source string, kept string, _key string"
WORDS = [f"w{i}" for i in range(400)]


def sentence(start, size):
    return " ".join(WORDS[(start * 37 + k * k) % 400] for k in range(size))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, and nulls, empty and repeated rows."""
    base, passage = sentence(1, 200), sentence(2, 60)
    found = [(i, sentence(i, 40 + i), f"s{i % 3}") for i in range(10, 30)]
    found += [(i, base.replace(" w", "\t\nw", i % 3), "s0") for i in range(40, 52)]
    found += [(i, f"{base} extra{i} tail{i}", None) for i in range(60, 75)]
    found += [(i, f"{sentence(i, 70)} {passage}", "s1") for i in range(80, 90)]
    found += [(1, None, "s1"), (2, "", None), (3, " \n", "s2"), (4, "one two", "s2"),
              (5, "One  TWO", "s2"), (None, base, "s1"), (None, "a text without id", "s1"),
              (7, "twice there", "s1"), (7, "twice there", "s1"), (8, "x" * 300_000, "s2")]
    return [(*r, "clash", "clash") for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_grouping(docs, rows):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for r in rows:
        groups[norm(r[1])].append(r[0])
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = groups[norm(r.text)]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
        assert r.text_sha256 == hashlib.sha256(norm(r.text).encode()).hexdigest()
    assert Counter(norm(r.text) for r in got if r.kept) == Counter(groups.keys())


def test_dropping_copies_keeps_columns(docs, empty):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.kept for r in kept.collect()} == {"clash"}
    assert exact_dedup.drop_copies(empty).count() == 0


def test_exact_copies_match_sql(spark, sf001):
    assert_same_rows(exact_dedup.exact_copies(spark, sf001), sf001, exact_dedup.EXACT_COPIES_SQL,
                     extra_views={"documents": pq.read_table(f"{sf001}/documents.parquet")})


def components(rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    parent = {i: i for i in sets}

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("light", [None, 1, 1000])
def test_similar_documents_match_all_pairs(docs, rows, light, monkeypatch):
    """Right whichever sizes count as light."""
    if light:
        monkeypatch.setattr(jaccard_join, "_light_size", lambda *_: light)
    known = docs.filter("doc_id is not null")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_documents(known).collect()}
    assert got == components([r for r in rows if r[0] is not None])


def test_one_of_each_component_stays(docs, rows, empty):
    kept = jaccard_join.keep_one_each(docs)
    ids = {i for i, (_, c) in components([r for r in rows if r[0] is not None]).items() if i == c}
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == ids | {None}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_an_id_with_two_texts_links_by_both(spark):
    one, two = sentence(1, 90), sentence(2, 700)
    rows = [(1, one), (2, one), (2, two), (3, f"{two} more"), (4, sentence(3, 90)), (5, one), (5, one)]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (1, 86, 1), (2, 86, 1), (2, 200, 1), (3, 201, 1), (4, 86, 4), (5, 86, 1), (5, 86, 1)]


@pytest.mark.parametrize("sizes", [(300, 330), (100, 128), (129, 120), (64, 70), (5, 4)])
def test_sketches_never_differ_more_than_sets(sizes):
    """Also when one is folded to the size of the other."""
    rng = np.random.default_rng(7)
    for _ in range(20):
        a = np.unique(rng.integers(0, 1 << 63, sizes[0], dtype=np.uint64))
        b = np.unique(np.concatenate([a[:sizes[1] - 5], rng.integers(0, 1 << 63, 5, dtype=np.uint64)]))
        x, y = jaccard_join._sketch(a), jaccard_join._sketch(b)
        fold = lambda s: s if len(s) == min(len(x), len(y)) else s[:len(s) // 2] ^ s[len(s) // 2:]
        differ = sum(int(w).bit_count() for w in (fold(x) ^ fold(y)).view(np.uint64))
        assert differ <= len(np.setxor1d(a, b))


def test_mix_meets_targets(spark, docs, empty, sf001):
    found = mixing.mix_sources(spark.read.parquet(f"{sf001}/documents.parquet")).toPandas()
    for _, group in found.groupby("target"):
        per_source = group["taken"].sum() / group.groupby("source_size").ngroups
        assert abs(per_source / group["target"].iloc[0] - 1) < 0.02
    assert (found["taken"] <= 2 * found["size"]).all()
    few = mixing.mix_sources(docs)
    assert few.count() == docs.count()
    assert few.collect() and mixing.repeat_documents(docs, few).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_targets_refill_by_weight(spark):
    """By hand: 1,500 words; b is full at 200, the rest is shared 5 to 1."""
    sizes = spark.createDataFrame([("a", 800), ("b", 100), ("c", 100)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 1100.0, "b": 200.0, "c": 200.0})


def tilt_by_bisection(size, share):
    """The tilt at which a source gives ``share`` of its words, and the documents' rates."""
    r = size / size.mean()
    rates = lambda tilt: np.minimum(np.exp(np.minimum(tilt * r, 1)), 2)
    low, high = -1e4, 1e4
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if (r * rates(middle)).sum() < share * r.sum() else (low, middle)
    return low, rates(low)


@pytest.mark.parametrize("share", [0.3, 1.0, 1.7, 1.999])
def test_tilt_matches_a_direct_search(spark, share):
    size = np.array([0, 1, 2, 3, 3, 40, 41, 500, 9000] + [10 + i for i in range(100)])
    sizes = spark.createDataFrame([("a", int(n)) for n in size], "source string, size long")
    found = mixing.balance(sizes, mixing.source_targets(sizes, total_share=share)).first().tilt
    assert found == pytest.approx(tilt_by_bisection(size, share)[0], rel=1e-4, abs=1e-5)


def test_copies_follow_the_tilted_rates(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i), "a") for i in range(400)],
                                 "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).toPandas().sort_values("doc_id")
    assert found["taken"].sum() == pytest.approx(found["target"].iloc[0], rel=0.01)
    _, rates = tilt_by_bisection(found["size"].to_numpy(), 1.5)
    quarters = found["copies"].to_numpy().reshape(4, 100).mean(axis=1)
    assert quarters == pytest.approx(rates.reshape(4, 100).mean(axis=1), abs=0.06)
    assert (np.diff(quarters) > 0).all()


def test_written_shards_hold_the_assigned_rows(spark, docs, tmp_path):
    sharding.write_shards(docs, f"{tmp_path}/shards", [1.0, 2.0, 1.0])
    written = spark.read.parquet(f"{tmp_path}/shards").selectExpr(
        "doc_id", "crc32(coalesce(text, '')) as text_crc32", "shard")
    assigned = sharding.assign_shards(docs, [1.0, 2.0, 1.0]).select("doc_id", "text_crc32", "shard")
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, assigned.collect()))


def test_shards_move_rows_only_to_the_new_one(docs, rows, empty):
    got = sharding.assign_shards(docs, [1.0, 2.0, 1.0]).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 3) for r in got)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty, [1.0]).count() == 0


# Addresses and numbers below are made up for the tests.
@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="a1.@+- (9z%", max_size=60))
def test_base_spans_match_plain_patterns(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    ip = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    got = [(s["kind"], s["start"], s["end"]) for s in personal_data.find_spans(text)]
    assert [g[1:] for g in got if g[0] == "email"] == [m.span() for m in re.finditer(email, text)]
    assert [g[1:] for g in got if g[0] == "ip"] == [
        m.span() for m in re.finditer(ip, text) if all(int(p) < 256 for p in m[0].split("."))]


def test_checksums_and_context():
    find = lambda t: [(s["kind"], t[s["start"]:s["end"]]) for s in personal_data.find_spans(t)]
    assert find("pay 4111 1111 1111 1111 now") == [("card", "4111 1111 1111 1111")]
    assert find("pay 4111 1111 1111 1112 now") == []
    assert find("to GB82 WEST 1234 5698 7654 32 AND on") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert find("call 555-010-1234") == [("local_phone", "555-010-1234")]
    assert find("part 555-010-1234") == []
    assert find("+1 (555) 010-1234 é") == [("phone", "+1 (555) 010-1234")]


def test_context_after_a_span_counts():
    # Numbers made up for this test.
    for text, kind in (("3782 822463 10005 (Amex card)", "short_card"), ("555-010-1234 (mobile)", "local_phone")):
        assert [s["kind"] for s in personal_data.find_spans(text)] == [kind]
        assert not personal_data.find_spans(text.partition(" (")[0])


def test_personal_data_of_odd_rows(docs, rows, empty):
    assert personal_data.find_personal_data(docs).count() == len(rows)
    assert personal_data.find_personal_data(empty).count() == 0


def test_quality_separates_held_out_texts(spark, sf001, docs, rows, empty):
    scored = quality.document_quality(spark, sf001).filter("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = scored.join(labels, "doc_id").toPandas()
    good, bad = (found[found["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.95
    none = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    odd = quality.score_quality(docs, none)
    assert odd.columns == [*docs.columns, "score"]
    assert {r.score for r in odd.collect()} == {0.5}
    assert quality.score_quality(empty, none).count() == 0


def test_interactions_follow_from_sums():
    """The factor sums against all pairs of features."""
    rng = np.random.default_rng(0)
    model = quality.Model(0.1, rng.random(quality.PLACES), rng.random((quality.PLACES, quality.FACTORS)))
    row = quality.Rows(np.array([3, 5, 9]), np.array([1.0, 0.5, 2.0]), np.array([0, 3]))
    x, w, f = row.value, model.weight[row.place], model.factors[row.place]
    pairs = sum(x[i] * x[j] * f[i] @ f[j] for i in range(3) for j in range(i))
    assert quality.margins(model, row)[0][0] == pytest.approx(0.1 + w @ x + pairs)


def test_language_model_counts_and_sums_to_one(docs, rows, empty):
    model = language_model.train_language_model(docs)
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for r in rows for w in tokens(r[1]))
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts))
    size = model.vocabulary.size
    assert size > 50
    assert model.others == pytest.approx(0.1 + sum(
        n + 0.1 for n in sorted(counts.values(), reverse=True)[size:]))
    number = np.arange(size + 1, dtype=np.int32)
    for context in np.random.default_rng(1).integers(0, size + 1, (5, language_model.CONTEXT, 1)):
        likely = model.network.log10_probabilities(np.repeat(context, size + 1, axis=1), number)
        assert (10 ** likely).sum() == pytest.approx(1, abs=1e-4)
    base = lambda t: sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                         for w in tokens(t))
    expected = sorted(round(base(r[1]), 6) for r in rows)
    got = language_model.score_texts(docs, model).collect()
    assert sorted(r.base_score for r in got) == pytest.approx(expected, abs=1e-5)
    assert all(r.n_known == r.n_tokens for r in got)
    assert language_model.score_texts(empty, model).count() == 0
    nothing = language_model.train_language_model(empty)
    assert nothing.tokens == 0
    assert all(r.n_known == 0 and r.score == pytest.approx(r.base_score)
               for r in language_model.score_texts(docs, nothing).collect())


def test_language_model_works_out_groups_of_like_size_together():
    rng = np.random.default_rng(3)
    size = np.append(rng.integers(0, 9, 60), 200)
    first = np.concatenate([[0], np.cumsum(size)])
    expected = rng.standard_normal((first[-1], 4)).astype(np.float32)
    own = rng.integers(0, 5, first[-1])
    target, bias = rng.standard_normal((61, 5, 4)).astype(np.float32), rng.standard_normal((61, 5)).astype(np.float32)
    parts = list(language_model._alike(first))
    assert len(parts) <= 5
    assert sorted(np.concatenate([some for some, *_ in parts])) == list(np.flatnonzero(size))
    for some, at, real in parts:
        found = language_model._slopes(expected[at], own[at], target[some], bias[some], real)
        for g, *slopes, n in zip(some, *found, size[some]):
            x = expected[first[g]:first[g + 1]]
            share = np.exp(x @ target[g].T + bias[g])
            share /= share.sum(axis=1, keepdims=True)
            share[np.arange(n), own[first[g]:first[g + 1]]] -= 1
            np.testing.assert_allclose(slopes[0][:n], share @ target[g], atol=1e-4)
            np.testing.assert_allclose(slopes[1], share.T @ x, atol=1e-4)
            np.testing.assert_allclose(slopes[2], share.sum(axis=0), atol=1e-4)


class Counts:
    """Stands in for the network and counts the tokens that it is shown."""

    words = 50

    def __init__(self):
        self.state = np.zeros(51, np.float32)

    def learn(self, before, number):
        self.state += np.bincount(number, minlength=51)

    def network(self):
        return self.state


def test_language_model_learns_from_every_token(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_PASSES", 1)
    docs = spark.createDataFrame([(" ".join(WORDS[:50] * 20),)] * 150, "text string")
    counts = language_model.train_language_model(docs).vocabulary
    got = language_model._fit_network(docs, counts, Counts(), 150_150)
    assert got.sum() == counts.count.sum() == 150_150


@pytest.mark.parametrize("at", [slice(None), np.array([4, 0, 7])])
def test_steps_shorten_with_the_squares_of_slopes_so_far(at):
    rng = np.random.default_rng(5)
    values, squares = rng.standard_normal((8, 3)), rng.random((8, 3)) + 1
    slope = rng.standard_normal(values[at].shape)
    new_values, new_squares = values.copy(), squares.copy()
    new_squares[at] += slope ** 2
    new_values[at] -= 0.1 * slope / np.sqrt(new_squares[at])
    language_model._move(values, squares, at, slope, 0.1)
    assert np.allclose(values, new_values) and np.allclose(squares, new_squares)


def test_context_stays_within_a_text():
    number, first = np.array([3, 1, 0, 0, 2, 3, 1, 2, 1, 0], np.int32), np.array([0, 3, 4, 10])
    end = language_model.Vocabulary(
        np.arange(4, dtype=np.uint64), np.ones(4, np.int64), np.arange(4, dtype=np.int32), 4)
    expected = [[0] * max(language_model.CONTEXT - i, 0) + number[a:a + i].tolist()
                for a, b in zip(first, first[1:]) for i in range(b - a)]
    got = end.before(number, first).T[:, ::-1].tolist()
    assert got == [e[-language_model.CONTEXT:] for e in expected]


def test_language_model_learns_which_words_follow(spark):
    """Two invented languages of 100 words each: the words before tell which one a text is in."""
    rng = np.random.default_rng(3)
    texts = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 100, 60))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.train_language_model(docs.filter("doc_id >= 100"))
    got = language_model.score_texts(docs.filter("doc_id < 100"), model).collect()
    gain = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert gain > 0.2  # log10(2) = 0.301 at best, but for the first word and the end


TOKENIZER = lambda: packing.worker_tokenizer(packing.word_tokenizer_path()).tokenizer


def token_ids(text):
    (_, ids, _), = packing.worker_tokenizer(packing.word_tokenizer_path()).encode(pa.array([text]))
    return (ids & ~packing.LAST).tolist()


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=40) | st.text(alphabet="aB'sÉß²1_,. \n’<|", max_size=40))
def test_word_tokens_are_the_tokenizers(text):
    assert token_ids(text) == [*TOKENIZER().encode(text, add_special_tokens=False).ids, packing.END]


def test_words_before_a_line_break_are_cut_like_others():
    data = np.frombuffer("end.\nIt's 42\tß’x\r\nno".encode(), np.uint8)
    starts, ends, single = packing.cut_words(data, np.array([0, len(data)]))
    found = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert found == ["end", ".", "It's", "4", "2", "ß’x", "no"]
    assert single.tolist() == [True, True, False, True, True, False, True]


def test_documents_left_out_change_no_other_score():
    rng = np.random.default_rng(6)
    tokens = [rng.integers(3, 60, 40).astype(np.uint32) | packing.LAST for _ in range(200)]
    found = packing.list_words(tokens)
    corpus = packing.Corpus(200, 8000, *np.unique(found.word, return_counts=True))
    whole, index = (packing.InvertedIndex(tokens, corpus) for _ in range(2))
    for doc in range(150):
        index.leave_out(doc)
    assert len(index.doc) < len(whole.doc) / 2
    for seed in (0, 149, 150, 199):
        assert (index.scores(seed)[150:] == whole.scores(seed)[150:]).all()


def test_words_of_many_tokens_are_told_apart():
    long = np.arange(3, 103, dtype=np.uint32)
    other = long[::-1].copy()
    long[-1] |= packing.LAST
    other[-1] |= packing.LAST
    found = packing.list_words([np.concatenate([long, long]), other, long])
    assert sorted(zip(found.doc.tolist(), found.count.tolist())) == [(0, 2), (1, 1), (2, 1)]
    assert len(set(found.word.tolist())) == 2


def test_words_are_learnt_anew_when_too_many(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    encoder = packing.WordTokenizer(packing.word_tokenizer_path())
    texts = ["", " ".join(WORDS), None, *(" ".join(WORDS[k:k + 9]) for k in range(0, 390, 7))]
    found = [ids[a:b] & ~packing.LAST for _, ids, bounds in encoder.encode(pa.array(texts))
             for a, b in zip(bounds, bounds[1:])]
    assert [f.tolist() for f in found] == [
        [*TOKENIZER().encode(t or "", add_special_tokens=False).ids, packing.END] for t in texts]


def test_packing_round_trip(docs, rows, empty):
    path = packing.word_tokenizer_path()
    got = packing.pack_documents(docs.coalesce(1), path, window=256, with_ids=True).collect()
    expected = Counter((r[0], tuple(token_ids(r[1] or ""))) for r in rows)
    sequences, whole = defaultdict(list), Counter()
    for p in got:
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        whole[p.doc_id] += p.length
    assert whole == sum((Counter({i: len(ids) * n}) for (i, ids), n in expected.items()), Counter())
    fill = []
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        fill.append(sum(n for _, n in parts))
    assert max(fill) == 256 and sum(f < 256 for f in fill) <= 1
    assert packing.pack_documents(empty, path).count() == 0


def packed_topics(spark, topics, per_topic, words_each, **options):
    """Sequences with the topics of their documents; topics take turns in the table."""
    rng = np.random.default_rng(3)
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu"]
    name = lambda t, w: "".join(syllables[int(d)] for d in f"{t:02d}{w:02d}")
    rows = [(k * topics + t, " ".join(name(t, w) for w in rng.integers(0, 40, words_each)))
            for k in range(per_topic) for t in range(topics)]
    found = defaultdict(list)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for p in packing.pack_documents(docs, packing.word_tokenizer_path(), **options).collect():
        found[p.sequence_id].append((p.offset, p.doc_id % topics))
    return [[t for _, t in sorted(s)] for s in found.values()]


def test_packing_finds_neighbours_across_the_table(spark):
    # A shard holds about a twelfth of the table, which any topic is dealt over.
    found = packed_topics(spark, 12, 40, 60, window=1024, shard_tokens=8000)
    same = [t == s[0] for s in found for t in s[1:]]
    assert np.mean(same) > 0.8


def test_packing_scores_words_that_many_documents_have(spark):
    # Each topic's words are in a third of the documents.
    found = packed_topics(spark, 3, 8, 60, window=512)
    assert np.mean([t == s[0] for s in found for t in s[1:]]) > 0.7


def test_packing_keeps_copies_apart(spark):
    rows = [(k, " ".join(WORDS[(k % 100) * 3 + i] for i in range(40))) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = defaultdict(list)
    for p in packing.pack_documents(docs, packing.word_tokenizer_path(), window=1024).collect():
        found[p.sequence_id].append(p.doc_id % 100)
    twice = [s for s in found.values() if len(set(s)) < len(s)]
    assert len(found) > 20 and len(twice) <= 2  # the last ones have nothing else left


def test_packing_takes_all_neighbours_of_a_window_by_one_seed():
    class Index:
        """Documents are the nearer to any seed the higher their number."""

        def scores(self, seed):
            return np.arange(300.0)

    found = [d for d, *_ in packing.pack_shard(np.full(300, 2), Index(), window=500)]
    assert found[:250] == [0, *range(299, 50, -1)]
