import math

import numpy as np

from snapkeep.llm import url_rules, vector_links
from snapkeep.llm.components import connected_components
from tests.llm.rows import collected


def roots(n, links):
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_components_of_paths_stars_and_repeats(spark):
    draw = np.random.default_rng(8)
    links = [(k, k + 1) for k in range(40)] + [(50, k) for k in range(60, 160)] + [tuple(x) for x in draw.integers(200, 300, (70, 2)).tolist()]
    rows = [*links, *links[:9], (7, 7), (None, 3), (4, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    want = roots(300, links)
    assert all(found.get(k, k) == want[k] for k in range(300))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(150, 8))
    near = base[draw.integers(0, 30, 250)] + draw.normal(scale=0.07, size=(250, 8))
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), (3 * base[6]).tolist()]
    labels = [int(x) for x in draw.integers(0, 3, len(vectors))]
    labels[-6:] = [labels[k] for k in (0, 1, 2, 3, 4, 6)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] * 8, [None] * 8, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, v, y, "clash") for k, (v, y) in enumerate(zip([*vectors, *odd, vectors[0]], [*labels, *[1] * len(odd), None]))]
    found = collected(vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rep string")), "vec_id")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.equal.outer(labels, labels)
    a, b = np.nonzero((x @ x.T >= 0.98) & same)
    links = [(i, j) for i, j in zip(a.tolist(), b.tolist()) if i != j] + [(len(vectors) + 6, len(vectors) + 7), (len(vectors) + 7, len(vectors) + 6)]
    want = roots(len(rows), links)
    for k in range(len(rows)):
        assert (found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (sum(i == k for i, _ in links), want[k], want[k] == k)


def test_vector_chain_across_two_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "choose_pivots", lambda distinct: np.eye(2))
    # Vectors 10 degrees apart link; the border between the cells lies at 45 degrees.
    rows = [(k, [math.cos(math.radians(x)), math.sin(math.radians(x))], 0) for k, x in ((1, 27), (3, 37), (2, 47))]
    found = collected(vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert {k: (r["n_links"], r["component_id"], r["kept"]) for k, r in found.items()} == {1: (1, 1, True), 2: (1, 1, False), 3: (2, 1, False)}


def test_pages_take_their_rule_or_that_of_an_alias(spark):
    canonical = '<html><LINK href="http://example.org/es/a" rel=canonical></html>'
    refresh = '<meta http-equiv="refresh" content="0; url=http://x.com/fr/b">'
    pages = [
        ("http://WWW.Example.org/es/a?x#y", None, "www.example.org", "/es/a", "example.org/es/", "block"),
        ("https://example.org/en/12", "", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2", "", "example.org", "/en/2", "org/", "allow"),
        ("ftp://a.com/de/?q", "", "a.com", "/de/", "com/de/", "block"),
        ("http://b.net/x", canonical, "b.net", "/x", None, "block"),
        ("https://b.net/x/#top", None, "b.net", "/x/", None, "block"),
        ("http://b.net/x?utm_source=feed", None, "b.net", "/x", None, "block"),
        ("http://c.net/", canonical + refresh, "c.net", "/", None, "allow"),
        ("http://d.net/y", None, "d.net", "/y", None, "allow"),
        ("http://notorg/", None, "notorg", "/", None, "allow"),
        ("example.org/es/", None, "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    rows = [(k, p[0], p[1], "clash") for k, p in enumerate(pages)]
    found = collected(url_rules.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string, host string"), url_rules.RULES), "page_id")
    # Pages 4 to 7 name one canonical address; page 7 also redirects to an allowed one, so their group is allowed.
    want = [(*p[2:5], "allow" if 4 <= k <= 7 else p[5]) for k, p in enumerate(pages)]
    assert [tuple(found[k][c] for c in ("host", "path", "rule", "verdict")) for k in range(len(pages))] == want
    alone = [r for r in rows if r[0] != 7]
    found = collected(url_rules.judge_pages(spark.createDataFrame(alone, "page_id long, url string, html string, host string"), url_rules.RULES), "page_id")
    assert [found[k]["verdict"] for k in (4, 5, 6)] == ["block"] * 3


def test_pages_name_relative_and_escaped_addresses(spark):
    canonical, refresh = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    pages = [
        ("http://a.com/x", canonical % "/de/a", "block"),
        ("http://b.net/x", canonical % "//a.com/de/a", "block"),
        ("http://a.com/de/sub/y", None, "block"),
        ("http://a.com/z/1", refresh % "../de/b", "block"),
        ("http://c.net/x", canonical % "/p?a=1&amp;b=2&copy=3", "block"),
        ("http://c.net/p?b=2&copy=3&a=1", refresh % "http&#58;//a.com/de/c", "block"),
        ("http://d.net/x", canonical % "/r?to=http://a.com/de/a", "allow"),
        (None, canonical % "/r?to=http://a.com/de/a", "allow"),
        ("http://e.net/x", canonical % "http://[a.com/de/a", "allow"),
    ]
    rows = [(k, *p[:2]) for k, p in enumerate(pages)]
    found = collected(url_rules.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), url_rules.RULES), "page_id")
    assert [found[k]["verdict"] for k in range(len(pages))] == [p[2] for p in pages]
    assert found[0]["component"] == found[1]["component"] and found[4]["component"] == found[5]["component"]
