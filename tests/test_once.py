"""Costly values are computed once, however many rules read them."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfline.functions import html as H
from shelfline.functions import urls as U
from shelfline.functions.once import once
from shelfline.operators.links import allowed_links
from shelfline.operators.listings import next_page_chains
from shelfline.operators.prices import supplier_price_index
from shelfline.operators.validate import accepted, check_items


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_value_is_used_as_it_is(spark):
    df = spark.sql("select * from values (2), (null) as t(n)")
    assert [r[0] for r in df.select(once(F.col("n"), lambda n: F.coalesce(n * n + n, F.lit(-1)))).collect()] == [6, -1]


def test_accepted_items_are_parsed_once(spark):
    items = spark.range(3).select(F.col("id").cast("string").alias("item"))
    plan = _plan(accepted(check_items(items), []))
    assert plan.lower().count("end of text") == 2  # the mark put behind the text, and the look for it


def test_url_keys_split_each_url_once(spark):
    df = spark.range(1).select(F.lit("https://a.example/").alias("base"), F.col("id").cast("string").alias("href"))
    plan = _plan(df.select(U.url_key(U.resolve_url(F.col("base"), F.col("href"))).alias("key")))
    assert plan.count("[^?#]*") <= 3  # the page's URL, the link's, the resolved one


def test_allowed_links_split_each_url_once(spark):
    links = spark.range(1).select(F.lit("s").alias("source"), F.col("id").cast("string").alias("from_url"), F.col("id").cast("string").alias("href"))
    sources = spark.sql("select 's' as source, 'a.example' as allowed_domain")
    assert _plan(allowed_links(links, sources)).count("[^?#]*") <= 3


def test_scope_of_a_search_is_found_once_not_at_every_node(spark):
    pages = spark.createDataFrame([], f"nodes {H.nodes_type_hint()}")
    nodes = F.col("nodes")
    inside = H.within_any(nodes, H.elements(nodes, H.tag_is("aside")), H.tag_is("a"))
    texts = H.texts_of_all(nodes, H.elements(nodes, H.tag_is("aside")))
    for found in (inside, texts, H.next_element_siblings(nodes, H.first(H.elements(nodes, H.tag_is("aside"))))):
        # Explained before it is optimized: an empty table would leave nothing to see.
        assert pages.select(found.alias("found"))._jdf.queryExecution().analyzed().toString().count("= aside") == 1


def test_price_index_computes_its_items_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(name: str) -> str:
        seen.add(1)
        return name

    rows = [("s", run, "Sheet", price) for run, price in (("r1", 10.0), ("r2", 20.0))]
    items = spark.createDataFrame(rows, "source string, run_id string, name string, price double").select(
        "source",
        "run_id",
        F.udf(count, "string")("name").alias("name"),
        F.array(F.struct("price")).alias("stocks"),
        F.lit("pc").alias("unit"),
        F.lit("RUB").alias("currency"),
    )
    assert [(r["run_id"], r["matched"], round(r["price_index"])) for r in supplier_price_index(items).orderBy("run_id").collect()] == [("r1", 0, 100), ("r2", 1, 200)]
    assert seen.value == len(rows)


def test_next_pages_are_resolved_once_for_all_rounds(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(url: str) -> str:
        seen.add(1)
        return url

    pages = [f"https://a.example/{n}" for n in range(6)]
    rows = [("s", "r", page, following) for page, following in zip(pages, [*pages[1:], None])]
    facts = spark.createDataFrame(rows, "source string, run_id string, url_key string, next_href string").select(
        "*", F.lit(True).alias("is_listing"), F.lit(False).alias("stops"), F.udf(count, "string")("url_key").alias("final_url")
    )
    found = next_page_chains(facts).collect()
    assert sorted(r["length"] for r in found) == [1, 2, 3, 4, 5, 6]
    assert seen.value <= len(rows)
