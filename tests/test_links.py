"""URL resolution, canonical keys, hosts, graph walks and paging."""

from __future__ import annotations

from urllib.parse import urljoin

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.functions import urls as U
from shelfline.operators import graph

BASE = "https://shop.example/catalog/c1/page/?x=1#top"
HREFS = [
    "",
    "  /a/b/  ",
    "//other.example/x",
    "113/",
    "./101/../101/",
    "../161/",
    "../../../../z",
    "?b=2&a=1",
    "#reviews",
    "mailto:sales@shop.example",
    "javascript:void(0)",
    "https://partner.example/p/1",
    "/x/./y/../z?q=1#f",
    ".",
    "..",
]


def test_resolve_matches_urljoin(spark):
    df = spark.createDataFrame([(BASE, h) for h in HREFS], "base string, href string")
    got = df.select("href", U.resolve_url(F.col("base"), F.col("href")).alias("u")).collect()
    for r in got:
        assert r["u"] == urljoin(BASE, r["href"].strip()), r["href"]


segment = st.sampled_from(["a", "b", ".", "..", "c1", ""])


@settings(max_examples=60, deadline=None)
@given(st.lists(segment, min_size=0, max_size=5), st.booleans(), st.sampled_from(["", "?k=v", "#f"]))
def test_resolve_property(spark, segs, absolute, tail):
    href = ("/" if absolute else "") + "/".join(s for s in segs if s) + tail
    df = spark.createDataFrame([(BASE, href)], "base string, href string")
    got = df.select(U.resolve_url(F.col("base"), F.col("href")).alias("u")).first()["u"]
    assert got == urljoin(BASE, href)


def test_url_key_and_host(spark):
    rows = [
        ("https://Shop.Example:8080/p/?b=2&a=1#x", "https://Shop.Example:8080/p/?a=1&b=2", "shop.example"),
        ("http://user@sub.shop.example/p", "http://user@sub.shop.example/p", "sub.shop.example"),
        ("mailto:a@b", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "u string")
    got = df.select(U.url_key(F.col("u")).alias("k"), U.host(F.col("u")).alias("h")).collect()
    assert [(g["k"], g["h"]) for g in got] == [(r[1], r[2]) for r in rows]


def test_breadth_first_with_cycles(spark):
    starts = spark.createDataFrame([("s", "r", "p")], "source string, run_id string, node string")
    edges = spark.createDataFrame(
        [("s", "r", "p", "q"), ("s", "r", "q", "p"), ("s", "r", "q", "r"), ("s", "r", "s", "p")],
        "source string, run_id string, src string, dst string",
    )
    got = {r["node"]: r["depth"] for r in graph.breadth_first(starts, edges).collect()}
    assert got == {"p": 0, "q": 1, "r": 2}


def test_spread_from_roots_first_root_label(spark):
    roots = spark.createDataFrame(
        [("s", "r", "x", (1,), "A - B"), ("s", "r", "v", (2,), "C - D")],
        "source string, run_id string, node string, rank struct<n:int>, label string",
    )
    edges = spark.createDataFrame(
        [("s", "r", "x", "y"), ("s", "r", "x", "z"), ("s", "r", "y", "w"), ("s", "r", "v", "w"), ("s", "r", "w", "y")],
        "source string, run_id string, src string, dst string",
    )
    got = {r["node"]: (r["depth"], r["label"]) for r in graph.spread_from_roots(roots, edges).collect()}
    assert got["z"] == (1, "A - B")
    assert got["w"] == (1, "A - B")


def test_inherit_labels_chains_and_cycles(spark):
    nodes = spark.createDataFrame(
        [
            ("s", "r", "a", None, "Cat"),
            ("s", "r", "b", "a", None),
            ("s", "r", "c", "b", None),
            ("s", "r", "d", "c", None),
            ("s", "r", "e", "missing", None),
            ("s", "r", "f", "g", None),
            ("s", "r", "g", "f", None),
        ],
        "source string, run_id string, node string, parent string, label string",
    )
    got = {r["node"]: r["label"] for r in graph.inherit_labels(nodes).collect()}
    assert got == {"a": "Cat", "b": "Cat", "c": "Cat", "d": "Cat", "e": "", "f": "", "g": ""}


def _pages(spark, pages):
    rows = [("s", "r", "L", i + 1, failed, links) for i, (failed, links) in enumerate(pages)]
    return spark.createDataFrame(
        rows, "source string, run_id string, listing string, page_no int, failed boolean, links array<string>"
    )


def test_reachable_pages_match_python_walk(spark, data_root):
    """Depths of the distributed walk equal a plain breadth-first search over the same edges."""
    from collections import defaultdict, deque

    from shelfline.plans import links as links_plan
    from shelfline.sources.tables import read_sources

    root = f"{data_root}/sf0.01"
    got = {
        (r["source"], r["run_id"], r["url_key"]): r["depth"]
        for r in links_plan.reachable_pages(spark, root).collect()
    }
    edges = defaultdict(set)
    runs = set()
    for r in links_plan.followed_links(spark, root).select("source", "run_id", "from_key", "url_key").collect():
        runs.add((r["source"], r["run_id"]))
        if r["from_key"] is not None and r["url_key"] is not None:
            edges[(r["source"], r["run_id"], r["from_key"])].add(r["url_key"])
    runs |= {(r["source"], r["run_id"]) for r in spark.read.parquet(f"{root}/links.parquet").select("source", "run_id").distinct().collect()}
    starts = {
        r["source"]: r["key"]
        for r in read_sources(spark, root)
        .select("source", U.url_key(U.resolve_url(F.col("start_url"), F.col("start_url"))).alias("key"))
        .collect()
    }
    want = {}
    for source, run in runs:
        start = starts[source]
        depth = {start: 0}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for nxt in edges.get((source, run, node), ()):
                if nxt not in depth:
                    depth[nxt] = depth[node] + 1
                    queue.append(nxt)
        want.update({(source, run, k): d for k, d in depth.items()})
    assert got == want
    assert max(got.values()) > 1


def test_page_categories_relabel_and_paged_products(spark):
    allowed = spark.createDataFrame(
        [
            ("s", "r", 1, "category", " стенды ", "root", "cat"),
            ("s", "r", 2, "product", "x", "cat", "p1"),
            ("s", "r", 3, "category", "Other", "root", "cat2"),
        ],
        "source string, run_id string, link_id bigint, role string, anchor string, from_key string, url_key string",
    )
    relabel = spark.createDataFrame([(1, "Инструменты, крепёж")], "link_id bigint, label string")
    paged = spark.createDataFrame(
        [
            ("s", "r", "p2", "cat2", ("L2", 1, 0)),
            ("s", "r", "p2", "cat", ("L1", 1, 0)),
            ("s", "r", "p1", "cat2", ("L0", 1, 0)),
        ],
        "source string, run_id string, node string, parent string, rank struct<listing:string,page_no:int,pos:int>",
    )
    got = {
        r["node"]: (r["role"], r["label"])
        for r in graph.page_categories(allowed, relabel=relabel, paged=paged).collect()
    }
    assert got == {
        "cat": ("category", "Инструменты, крепёж"),
        "cat2": ("category", "Other"),
        "p1": ("product", "Инструменты, крепёж"),
        "p2": ("product", "Инструменты, крепёж"),
    }
