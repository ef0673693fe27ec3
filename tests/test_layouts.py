"""Each layout on a small hand-written page: extraction, then the shared validation."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfline.operators import api as A
from shelfline.operators import layouts as Y
from shelfline.operators.validate import check_items
from shelfline.sources.html_nodes import parse_html, with_nodes

CAPTURE_SCHEMA = (
    "capture_id bigint, source string, run_id string, url string, final_url string, "
    "fetched_at timestamp_ntz, attempt int, status int, error string, content_type string, "
    "body string, is_start boolean"
)
SOURCES_SCHEMA = (
    "source string, layout string, host string, api_host string, start_url string, "
    "allowed_domain string, max_retries int, compact_export boolean"
)
T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def _captures(spark, rows):
    data = [
        (i + 1, src, "r1", url, url, T0 + dt.timedelta(seconds=i), 1, 200, None, ctype, body, False)
        for i, (src, url, ctype, body) in enumerate(rows)
    ]
    return spark.createDataFrame(data, CAPTURE_SCHEMA)


def _sources(spark):
    rows = [
        ("s_price", "price_table", "p.example", None, "https://p.example/", "p.example", 3, False),
        ("s_spec", "spec_page", "s.example", None, "https://s.example/", "s.example", 2, False),
        ("s_var", "variant_page", "v.example", None, "https://v.example/", "v.example", 3, False),
        ("s_script", "script_stock", "b.example", None, "https://b.example/", "b.example", 3, True),
        ("s_feed", "offer_feed", "f.example", None, "https://f.example/", "f.example", 3, False),
        ("s_api", "catalog_api", "a.example", "api.a.example", "https://api.a.example/", "a.example", 3, False),
    ]
    return spark.createDataFrame(rows, SOURCES_SCHEMA)


def _pages(spark, layout, body, source):
    caps = _captures(spark, [(source, f"https://x.example/{layout}/1/", "text/html; charset=utf-8", body)])
    return Y.html_pages(caps, _sources(spark), layout)


def _cat(df):
    return df.withColumn("category", F.lit("Cat"))


def _validated(records):
    rows = check_items(records).collect()
    return [r for r in rows if r["reason"] is None], [r for r in rows if r["reason"] is not None]


def _stocks(row):
    return [tuple(s) for s in row["stocks"]]


def test_parser_repairs_markup():
    nodes = parse_html("<ul><li>a<li>b</ul><p>x<div>y</div><br><table><tr><td>1<td>2</table>")
    tags = [n["tag"] for n in nodes]
    assert tags.count("li") == 2 and tags.count("td") == 2
    li = [n for n in nodes if n["tag"] == "li"]
    assert li[0]["end_pos"] < li[1]["pos"]
    div = next(n for n in nodes if n["tag"] == "div")
    assert nodes[div["parent_pos"]]["tag"] == "#document"


def test_price_table_golden(spark):
    body = (
        '<table class="price-table pprtbl">'
        "<tr><th>Товар</th><th>Ед.</th><th>Цена</th></tr>"
        "<tr><td>Лист  3 мм</td><td>лист</td><td>1 250,50</td></tr>"
        "<tr><td><b>Клей</b></td><td>шт</td><td>90</td></tr>"
        "</table>"
    )
    rows = _cat(Y.price_table_rows(_pages(spark, "price_table", body, "s_price")))
    ok, _ = _validated(Y.price_table_records(rows).withColumnRenamed("row_pos", "pos"))
    assert len(ok) == 1
    assert ok[0]["product_code"] == ok[0]["name"] == "Лист 3 мм"
    assert list(ok[0]["unit"]) == ["лист"]
    assert _stocks(ok[0]) == [("Москва", 0, 1250.5)]


SPEC = (
    '<div id="phil_name_in_select"> Казань </div>'
    '<div class="cont_page"><div id="product" data-articul="Z-1"></div><h1 class="js_c1name">Профиль</h1>'
    '<span class="rub">1 250</span><span class="kop">{kop}</span>'
    '<div class="tovar_amount"><span class="amount" data-initial_amount="14"></span></div></div>'
    '<div id="tab-1"><table class="tables"><tr><td><strong>Вес</strong></td><td> 2 кг </td></tr></table></div>'
)


def test_spec_page_golden(spark):
    fields = _cat(Y.spec_page_fields(_pages(spark, "spec_page", SPEC.format(kop=",50"), "s_spec")))
    ok, _ = _validated(Y.spec_page_records(fields))
    assert len(ok) == 1
    r = ok[0]
    assert (r["product_code"], r["name"], list(r["unit"]), r["weight"]) == ("Z-1", "Профиль", ["шт"], "2 кг")
    assert _stocks(r) == [("Казань", 14, 1250.5)]
    fields = Y.spec_page_fields(_pages(spark, "spec_page", SPEC.format(kop="50"), "s_spec"))
    assert fields.first()["price"] == 125050.0


def test_variant_page_golden(spark):
    body = (
        "<h1>Ткань</h1>"
        '<span class="sz-full-price-prod" priceid="1" price="300">300</span>'
        '<span class="sz-full-price-prod" priceid="2" price="900.5">900,5</span>'
        '<div class="sz-text-large">Ширина, см</div><div> 160 </div>'
        '<div class="sz-color-block sz-color-block-active"><a uk-tooltip="Белый"></a></div>'
        '<span class="uk-position-relative uk-position-z-index">За пог.м</span>'
        '<span class="uk-position-relative uk-position-z-index">За кг</span>'
        '<input type="number" max="25">'
    )
    tiered = _cat(Y.tier_prices(Y.variant_page_fields(_pages(spark, "variant_page", body, "s_var"))))
    ok, _ = _validated(Y.variant_page_records(tiered))
    r = ok[0]
    assert r["product_code"] == r["name"] == "Ткань (Белый)"
    assert list(r["unit"]) == ["За пог.м", "За кг"] and r["unit_is_list"]
    assert r["width"] == "160"
    assert _stocks(r) == [("Москва", 25, 300.0), ("Москва", 25, 900.5)]


SCRIPT = (
    '<h1 class="product_detail_title">Баннер</h1>'
    '<div class="product_detail_info_block__article"><span>Артикул</span><span>T-9</span></div>'
    '<span class="product_card__block__new_price_product">1&nbsp;200 руб.</span>'
    '<div class="product_detail_info_block__line"><script>\n'
    "a = '<i data-store-selector=\"name\">Тверь</i><i data-store-selector=\"quantity\" class=\"many\">да</i>';\n"
    "{second}"
    "</script></div>"
)
SECOND = "b = '<i data-store-selector=\"name\">Тверь</i><i data-store-selector=\"quantity\" class=\"many\">да</i>';\n"


def test_script_stock_golden(spark):
    fields = _cat(Y.script_stock_fields(_pages(spark, "script_stock", SCRIPT.format(second=SECOND), "s_script")))
    ok, _ = _validated(Y.script_stock_records(fields))
    r = ok[0]
    assert (r["product_code"], r["name"], list(r["unit"]), r["currency"]) == ("T-9", "Баннер", ["шт"], "RUB")
    assert _stocks(r) == [("Тверь", 10, 1200.0)]
    fields = _cat(Y.script_stock_fields(_pages(spark, "script_stock", SCRIPT.format(second=""), "s_script")))
    ok, bad = _validated(Y.script_stock_records(fields))
    assert not ok and bad[0]["reason"] == "missing_price"


def test_price_and_currency(spark):
    cases = [
        ("1 200,50 руб.", 1200.5, "RUB"),
        ("1 200 руб.", 1.0, "200"),
        ("15 €", 15.0, "€"),
        ("По запросу", 0.0, "запросу"),
        ("99", 99.0, "RUB"),
        ("", 0.0, "RUB"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    price, currency = Y.price_and_currency(F.col("t"))
    got = [(r["p"], r["c"]) for r in df.select(price.alias("p"), currency.alias("c")).collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_script_ids(spark):
    cases = [
        ("<script>var productId = Number( 42 );</script><script>offer_id: 'A7'</script>", "42", "A7"),
        ("<script>init(); var productId = Number(42);</script>", "", None),
        ("<script>var productId = 42;</script><script>go({offer_id: 'A7', n: 1})</script>", None, "A7, n: 1})"),
        ("<script>var offer_id = 7</script>", None, "id = 7"),
    ]
    rows = [("s_feed", f"https://f.example/p/{i}/", "text/html", f"<h1>x</h1>{b}") for i, (b, _, _) in enumerate(cases)]
    pages = Y.html_pages(_captures(spark, rows), _sources(spark), "offer_feed")
    got = {r["capture_id"]: (r["api_id"], r["offer_id"]) for r in Y.script_ids(pages).collect()}
    assert [got[i + 1] for i in range(len(cases))] == [(c[1], c[2]) for c in cases]


def test_offer_feed_golden(spark):
    page = "<h1>Плёнка</h1><script>var productId = Number(42);</script><script>offer_id: 'A7'</script>"
    offers = json.dumps(
        [
            {
                "name": "матовая",
                "prices": [{"price": 80}, {"price": 70}],
                "restsWarehouses": [{"store": {"name": "Москва"}, "rest": 3}],
                "rests": [{"store": {"name": "Москва"}, "rest": 3}, {"rest": 5.9}],
            },
            {"name": "", "prices": [{"price": 60}]},
            {"name": "пустая", "prices": []},
        ],
        ensure_ascii=False,
    )
    caps = _captures(
        spark,
        [
            ("s_feed", "https://f.example/catalog/1/", "text/html", page),
            ("s_feed", "https://f.example/get_offers?id=42", "application/json", offers),
        ],
    )
    sources = _sources(spark)
    ids = Y.script_ids(Y.html_pages(caps, sources, "offer_feed"))
    joined = Y.join_offers(ids, Y.offer_lists(caps, sources), sources).filter("ok").withColumn("category", F.lit(None))
    variants = Y.offer_variants(caps, sources)
    ok, _ = _validated(Y.offer_feed_records(joined, variants).withColumnRenamed("variant_pos", "pos"))
    got = {r["name"]: (r["product_code"], _stocks(r)) for r in ok}
    assert got == {
        "Плёнка матовая": ("A7 / 42", [("Москва", 3, 80.0), ("На других", 5, 80.0)]),
        "Плёнка": ("A7 / 42", [("Основной", 0, 60.0)]),
    }


def test_catalog_api_offers(spark):
    body = json.dumps(
        {
            "data": {
                "offers": {
                    "data": [
                        {
                            "id": 7,
                            "id_1s": "X",
                            "title": "Винил",
                            "unit": "м",
                            "prices": [{"unit": "рул", "price": "5000"}, {"unit": "м", "price": "110.5"}],
                            "restsAvailable": [{"title": "м", "amount": 12.9}],
                            "restsAllStore": [{"title": "кг", "amount": 40}],
                            "properties": [{"name": "Ширина", "value": "1"}, {"name": "Ширина рулона", "value": "1.26"}],
                        },
                        {"id": 7, "title": "Повтор"},
                        {"id": 8, "title": "Нож"},
                    ]
                }
            }
        },
        ensure_ascii=False,
    )
    caps = _captures(spark, [("s_api", "https://api.a.example/api/product-offer/list?slug=v&page=1&isAvailable=false", "application/json", body)])
    api = A.api_captures(caps, _sources(spark))
    offers = A.offers(api)
    firsts = A.dedup_offers(offers).select("capture_id", "pos")
    picked = offers.join(firsts, ["capture_id", "pos"]).withColumn("_v", F.col("offer"))
    records = picked.select(
        "capture_id", "pos", "source", "run_id", A.offer_item_json(F.col("_v"), F.lit("Cat"), F.lit("a.example")).alias("item")
    )
    ok, _ = _validated(records)
    got = {r["product_code"]: r for r in ok}
    assert set(got) == {"X/7", "/8"}
    assert got["X/7"]["width"] == "1.26" and list(got["X/7"]["unit"]) == ["м"]
    assert _stocks(got["X/7"]) == [("Москва (м)", 12, 110.5), ("Все склады (кг)", 40, 5000.0)]
    assert _stocks(got["/8"]) == [("Нет в наличии", 0, 0.0)]
    assert got["/8"]["url"] == "https://a.example/offer/8"


def test_with_nodes_keeps_columns(spark):
    df = spark.createDataFrame([(1, "a", "<p>x</p>"), (2, "b", None)], "capture_id bigint, k string, body string")
    rows = with_nodes(df).orderBy("capture_id").collect()
    assert rows[0]["k"] == "a" and rows[0]["nodes"][2]["text"] == "x"
    assert rows[1]["nodes"] is None
