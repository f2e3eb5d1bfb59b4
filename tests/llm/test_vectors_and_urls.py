"""Neighbour search against brute force, and URL rules and trees, on made-up rows."""

import numpy as np

from tessera.llm import nearest, quality, url_filter


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((3000, 16)) + rng.integers(0, 4, 3000)[:, None]
    points[5:300:7] = points[5]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [1.0, None] * 8),
           (9400, [1.0] * 3), (9500, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 100))
    hits = 0
    for q, found in got.items():
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        assert [r for r, _, _ in sorted(found)] == list(range(1, 11))
        assert np.allclose([s for _, _, s in found], far[[v for _, v, _ in found]])
        hits += len({v for _, v, _ in found} & set(best))
    assert hits / len(got) / 10 >= 0.9
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [3.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(vectors, vectors.filter("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 1.0), (0, 2, 1, 2.0)]


def test_repeated_ids_are_listed_once(spark):
    """Ids 0 to 39 have two vectors each, 40 to 59 the same one twice."""
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(4).tolist()) for i in [*range(100), *range(40)]]
    rows += rows[40:60]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [0, 20, 40, 80]
    got = {}
    for r in nearest.nearest_neighbours(vectors, vectors.filter(f"vec_id in {tuple(asked)}")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for q in asked:
        far = {}
        for own in [np.array(v) for i, v in rows if i == q]:
            for i, v in rows:
                if i != q:
                    far[i] = min(far.get(i, np.inf), np.sqrt(((own - v) ** 2).sum()))
        found = sorted(got[q])
        assert [r for r, _, _ in found] == list(range(1, 11)) and len({v for _, v, _ in found}) == 10
        assert [s for _, _, s in found] == sorted(s for _, _, s in found)
        hits += len({v for _, v, _ in found} & set(sorted(far, key=lambda i: (far[i], i))[:10]))
    assert hits >= 36


def test_rules_and_trees(spark):
    urls = ["http://A.Example.NET/en/x?u=http://b.org/fr/", "https://example.net/de/", "http://x.org/fr/1",
            "http://notexample.com/de/1", "http://example.com/de/1#/x", "http://net", "no scheme", "", None,
            "http://net?x=/en/"]
    labelled = spark.createDataFrame(
        [(f"http://good{i}.example.com/{i}", 0) for i in range(60)]
        + [(f"http://bad-site-{i}.example.com/{i}", 1) for i in range(60)] + [(None, 1)],
        "url string, unwanted int")
    model = url_filter.train_url_filter(labelled)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.path, r.rule) for r in url_filter.judge_urls(pages, model).orderBy("page_id").collect()]
    assert got == [("a.example.net", "/en/x", "example.net/en/"), ("example.net", "/de/", "net/"),
                   ("x.org", "/fr/1", "org/fr/"), ("notexample.com", "/de/1", None),
                   ("example.com", "/de/1", "example.com/de/"), ("net", "", None), ("", "", None),
                   ("", "", None), ("", "", None), ("net", "", None)]
    new = spark.createDataFrame([(1, "http://fine.example.com/7"), (2, "http://odd-site-9.example.com/7")],
                                "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(new, model).collect()} == {1: "allow", 2: "block"}
    plain = url_filter.train_url_filter(labelled.filter("unwanted = 0"))
    assert {r.verdict for r in url_filter.judge_urls(new, plain).collect()} == {"allow"}


def test_trees_learn_from_page_texts_and_hold_on_new_hosts(spark):
    """Made-up pages: hosts with numbers in their names serve symbols instead of prose."""
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("ta", "re", "mo", "li", "su") for b in ("n", "ver", "ling", "st")]
    prose = lambda: " ".join(rng.choice(words, 40)) + "."
    junk = lambda: " ".join(f"{w}$$$ ###" for w in rng.choice(words, 40))
    docs = spark.createDataFrame([(i, junk() if i % 2 else prose()) for i in range(300)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) as quality")
    html = lambda text: f"<html><script>var a='###$$$';</script><p class='x'>{text}</p></html>"
    pages, bad = [], {}
    for i in range(400):
        host = f"{rng.choice(words)}-{rng.choice(words)}{i if i % 4 == 0 else ''}.example.com"
        url = f"https://{host}/{rng.choice(words)}/{rng.integers(1000)}"
        bad[url] = int(i % 4 == 0)
        pages.append((url, html(junk() if i % 4 == 0 else prose())))
    known, new = pages[:300], pages[300:]
    rows = spark.createDataFrame([*known, (None, html(junk())), ("http://none.example.com/", None)],
                                 "url string, html string")
    labelled = url_filter.label_by_content(rows, quality.train_quality(docs, labels))
    got = {r.url: r.unwanted for r in labelled.collect()}
    assert got.pop("http://none.example.com/") is None and got.pop(None) == 1
    assert np.mean([got[u] == bad[u] for u, _ in known]) > 0.97
    asked = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(new)], "page_id long, url string")
    judged = url_filter.judge_urls(asked, url_filter.train_url_filter(labelled), rules=[]).collect()
    assert np.mean([(r.verdict == "block") == bad[new[r.page_id][0]] for r in judged]) > 0.9


def test_pages_with_odd_rows(spark, tmp_path):
    """Null and empty pages, repeated rows, a clashing column, and tables without rows."""
    pages = spark.createDataFrame(
        [(1, "http://a.org/x", "<p>a</p>", "c"), (1, "http://a.org/x", "<p>a</p>", "c"), (None, None, None, None),
         (2, "", "", ""), (3, "http://b.net/", "<script>" + "x" * 200_000, "c")],
        "page_id long, url string, html string, score string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for name, some in (("all", 5), ("none", 0)):
        for table, rows in (("pages", pages), ("documents", docs), ("labels", labels)):
            rows.limit(some).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        assert url_filter.page_verdicts(spark, f"{tmp_path}/{name}").count() == some
