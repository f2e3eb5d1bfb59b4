"""Name clusters against a union-find over the same rows."""

from tessera.operators import components, connected_components
from tessera.plans import jobs
from tessera.sources import SourceSet


def test_name_components_match_union_find(spark, odd):
    src = SourceSet(spark, odd)
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for t in ("lookup_table", "countries", "life_expectancy", "economies", "religions",
              "covid19_basic_differences"):
        for r in src.table(t).select("country").collect():
            if r.country is not None:
                find(("name", r.country))
    for t, c in (("lookup_table", "iso3"), ("countries", "iso3"), ("life_expectancy", "iso3"),
                 ("covid19_tests", "ISO")):
        for r in src.table(t).select(c).collect():
            if r[0] is not None:
                find(("code", r[0]))
    for t in ("lookup_table", "countries", "life_expectancy"):
        for r in src.table(t).select("country", "iso3").collect():
            if r.country is not None and r.iso3 is not None:
                union(("name", r.country), ("code", r.iso3))
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {}
    for group in members.values():
        label = min(text for _, text in group)
        for kind, text in group:
            expected[(text, kind)] = (label, len(group))
    got = {(r.node, r.kind): (r.cluster, r.cluster_size)
           for r in jobs.name_components(spark, odd).collect()}
    assert got == expected


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    """A chain of 1,000 links in one cluster, beside a single node."""
    links = [(i, i + 1) for i in range(1000)]
    nodes = spark.createDataFrame([(i,) for i in range(1001)] + [(5000,)], "id long")
    edges = spark.createDataFrame(links, "a_id long, b_id long")
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or step(e))
    got = dict(connected_components(nodes, edges, key=["id"], label="id").collect())
    assert got == {**{i: 0 for i in range(1001)}, 5000: 5000}
    assert len(rounds) <= 15
