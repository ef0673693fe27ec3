"""Item and link extraction for the five HTML layouts, as column rules over page node arrays.

Every layout turns its pages into *raw item records*: JSON text shaped like the records a
supplier emits (``category``, ``product_code``, ``name``, ``stocks``, ``unit``, ...).  Those
records then go through the one shared validation (:mod:`shelfline.operators.validate`), so
all layouts end in the same catalog shape, with the same rules and the same rejects.

Per-page work is a ``select`` of higher-order functions over the page's own node array: no
join and no shuffle.  Arrays of small structs are built per page first and exploded last,
so the node array is never copied once per output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import html as H
from shelfline.functions import jsonvals as J
from shelfline.functions import urls as U
from shelfline.functions.text import (
    clean_text,
    extract_price,
    extract_quantity,
    is_price_on_request,
    number_text_to_double,
    strip_ws,
)
from shelfline.operators.captures import distinct_pages, usable
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.links import EXCLUDED_CATEGORIES, rename_categories, sources_of_layout
from shelfline.operators.properties import block_texts
from shelfline.operators.validate import MAIN_STOCK, PIECE
from shelfline.sources.html_nodes import with_nodes

RUN = ["source", "run_id"]
PAGE_COLUMNS = ["capture_id", "source", "run_id", "url", "final_url", "fetched_at", "body"]

MOSCOW = "Москва"  # the warehouse of the price-list and colour-variant layouts
OTHERS = "На других"  # default name of a non-local warehouse ("at others")
MAIN_WAREHOUSE = "Основной склад"  # default warehouse of a specification card
STANDARD_COLOUR = "Стандартный"  # colour of a variant page that names none
PER_PIECE = "За шт."  # unit label "per piece" of the colour-variant layout
ON_REQUEST_SUFFIX = " (Цена: По запросу)"  # added to names whose price is on request
# Warehouses already counted among a variant's local stock, so never repeated from "rests".
LOCAL_WAREHOUSES = ["Подольск", "Подольск-транзит", "Москва"]
# Currency words that mean roubles.
ROUBLE_WORDS = ["р.", "руб.", "руб", "р"]
# Dimension labels of the specification table: weight, length, width, height.
SPEC_LABELS = {"weight": "Вес", "length": "Длина", "width": "Ширина", "height": "Высота"}


def _nodes() -> Column:
    """The page node array column."""
    return F.col("nodes")


def html_pages(captures: DataFrame, sources: DataFrame, layout: str) -> DataFrame:
    """Distinct 2xx HTML captures of one layout with their node arrays (body dropped)."""
    pages = captures.join(sources_of_layout(sources, layout), "source", "left_semi")
    pages = usable(pages, content_prefix="text/html", distinct=distinct_pages).select(*PAGE_COLUMNS)
    return with_nodes(pages)


def _v(value) -> Column:
    return F.lit(value).cast("variant")


def item_json(**fields: Column) -> Column:
    """A raw item record as JSON text; keys in the order given, nulls written."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})


def entry(stock: Column, quantity: Column, price: Column) -> Column:
    return F.struct(stock.alias("stock"), quantity.alias("quantity"), price.alias("price"))


def _first_text(pred: H.Pred) -> Column:
    return H.text(_nodes(), H.first(H.elements(_nodes(), pred)))


def _texts_of(pred: H.Pred) -> Column:
    """``::text`` of all matching elements: their direct text nodes, flattened in order."""
    return H.texts_of_all(_nodes(), H.elements(_nodes(), pred))


# --- offer_feed: product pages with inline scripts, variants from JSON offer lists -----------


def _nonempty(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


def script_ids(pages: DataFrame) -> DataFrame:
    """API id, offer id and product flag read from each page's inline scripts, plus its h1 text."""
    scripts = F.transform(
        H.elements(_nodes(), H.tag_is("script")), lambda s: F.coalesce(H.text(_nodes(), s), F.lit(""))
    )
    df = pages.select(
        *pages.columns,
        H.first(F.filter(scripts, lambda s: s.contains("productId"))).alias("_sp"),
        H.first(F.filter(scripts, lambda s: s.contains("offer_id"))).alias("_so"),
        H.first(_texts_of(H.tag_is("h1"))).alias("_h1"),
    )
    sp, so = F.col("_sp"), F.col("_so")
    i_open, i_close = F.instr(sp, "("), F.instr(sp, ")")
    api_id = (
        F.when(sp.isNull() | (i_open == 0) | (i_close == 0), F.lit(None).cast("string"))
        .when(i_close < i_open, F.lit(""))
        .otherwise(strip_ws(sp.substr(i_open + 1, i_close - i_open - 1)))
    )
    offer_id = F.when(so.isNull(), F.lit(None).cast("string")).otherwise(
        clean_text(F.regexp_replace(so.substr(F.instr(so, "offer_id:") + 11, F.lit(50)), "'", ""))
    )
    return (
        df.withColumn("api_id", api_id)
        .withColumn("offer_id", offer_id)
        .withColumn("is_product", _nonempty(F.col("api_id")) & _nonempty(F.col("offer_id")))
        .withColumn("h1", clean_text(F.col("_h1")))
        .drop("_sp", "_so", "_h1")
    )


def offer_variants(captures: DataFrame, sources: DataFrame, layout: str = "offer_feed") -> DataFrame:
    """Variants of every usable offer list, with their raw stock entries (values still as JSON).

    ``skip`` marks a variant whose ``prices`` list is present but empty; only that variant is
    dropped, never the rest of its list.
    """
    lists = captures.join(sources_of_layout(sources, layout), "source", "left_semi")
    lists = usable(lists).filter(F.col("url").contains("/get_offers?"))
    arr = F.try_variant_get(J.parse_json(F.col("body")), "$", "array<variant>")
    rows = lists.select("capture_id", *RUN, F.posexplode(arr).alias("variant_pos", "var"))
    var = F.col("var")
    prices = F.try_variant_get(var, "$.prices", "array<variant>")
    first_price = F.try_variant_get(F.try_element_at(prices, F.lit(1)), "$.price", "variant")
    price = F.when(first_price.isNull(), _v(0.0)).otherwise(first_price)
    empty = F.array().cast("array<variant>")

    def name_of(e: Column, default: str) -> Column:
        n = F.try_variant_get(e, "$.store.name", "variant")
        return F.when(n.isNull(), _v(default)).otherwise(n)

    def raw_entry(e: Column, default: str) -> Column:
        rest = F.try_variant_get(e, "$.rest", "variant")
        return entry(name_of(e, default), F.when(rest.isNull(), _v(0)).otherwise(rest), F.col("_price"))

    local = F.transform(
        F.coalesce(F.try_variant_get(var, "$.restsWarehouses", "array<variant>"), empty),
        lambda e: raw_entry(e, MAIN_STOCK),
    )

    def counted_locally(e: Column) -> Column:
        n = F.try_variant_get(e, "$.store.name", "variant")
        return F.coalesce(J.is_string(n) & J.as_string(n).isin(LOCAL_WAREHOUSES), F.lit(False))

    others = F.transform(
        F.filter(
            F.coalesce(F.try_variant_get(var, "$.rests", "array<variant>"), empty),
            lambda e: ~counted_locally(e),
        ),
        lambda e: raw_entry(e, OTHERS),
    )
    merged = F.concat(local, others)
    entries = F.when(F.size(merged) == 0, F.array(entry(_v(MAIN_STOCK), _v(0), F.col("_price")))).otherwise(merged)
    name = F.try_variant_get(var, "$.name", "variant")
    return (
        rows.withColumn("_price", price)
        .select(
            "capture_id",
            *RUN,
            F.col("variant_pos").cast("int").alias("variant_pos"),
            (prices.isNotNull() & (F.size(prices) == 0)).alias("skip"),
            F.when(J.is_string(name), J.as_string(name)).alias("variant_name"),
            entries.alias("entries"),
        )
    )


def merged_warehouses(variants: DataFrame) -> DataFrame:
    """One row per stock entry of each kept variant, values converted like validation does."""
    rows = variants.filter(~F.col("skip")).select(
        "capture_id", "variant_pos", F.posexplode("entries").alias("entry_pos", "_e")
    )
    stock = F.col("_e.stock")
    return rows.select(
        "capture_id",
        "variant_pos",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.when(F.is_variant_null(stock), F.lit(None).cast("string")).otherwise(J.as_string(stock)).alias("stock"),
        J.to_quantity(F.col("_e.quantity")).alias("quantity"),
        J.to_price(F.col("_e.price")).alias("price"),
    )


def offer_lists(captures: DataFrame, sources: DataFrame, layout: str = "offer_feed") -> DataFrame:
    """Per (source, run, URL) of an offer list: the first 2xx capture and whether it holds offers."""
    lists = captures.join(sources_of_layout(sources, layout), "source", "left_semi")
    lists = usable(lists).filter(F.col("url").contains("/get_offers?"))
    arr = F.try_variant_get(J.parse_json(F.col("body")), "$", "array<variant>")
    return lists.groupBy(*RUN, "url").agg(
        F.min(F.struct("fetched_at", "capture_id", F.coalesce(F.size(arr) > 0, F.lit(False)).alias("ok"))).alias("_f")
    ).select(*RUN, F.col("url").alias("offers_url"), F.col("_f.capture_id").alias("offers_capture_id"), F.col("_f.ok").alias("ok"))


def join_offers(ids: DataFrame, lists: DataFrame, sources: DataFrame) -> DataFrame:
    """Product pages with the offer list their API id names; ``ok`` false sends a page to rejects."""
    hosts = broadcast_if_small(sources.select("source", "host"))
    products = ids.filter(F.col("is_product") & (F.col("h1") != "")).join(hosts, "source", "left")
    products = products.withColumn(
        "offers_url", F.concat(F.lit("https://"), F.col("host"), F.lit("/get_offers?id="), F.col("api_id"))
    )
    return products.join(lists, [*RUN, "offers_url"], "left").withColumn("ok", F.coalesce(F.col("ok"), F.lit(False)))


def offer_feed_records(matched: DataFrame, variants: DataFrame) -> DataFrame:
    """Raw item records: one per kept variant of each product page with a usable offer list."""
    v = variants.filter(~F.col("skip")).select(
        F.col("capture_id").alias("offers_capture_id"), "variant_pos", "variant_name", "entries"
    )
    rows = matched.join(v, "offers_capture_id")
    suffix = F.when(_nonempty(F.col("variant_name")), F.concat(F.lit(" "), F.col("variant_name"))).otherwise(F.lit(""))
    item = item_json(
        category=F.coalesce(F.col("category"), F.lit("")),
        product_code=F.concat(F.col("offer_id"), F.lit(" / "), F.col("api_id")),
        name=F.concat(F.col("h1"), suffix),
        stocks=F.col("entries"),
        unit=F.lit(PIECE),
        currency=F.lit("RUB"),
        url=F.col("final_url"),
    )
    return rows.select("capture_id", "variant_pos", *RUN, item.alias("item"))


# --- price_table: one item per qualifying row of a price list -------------------------------


def price_table_rows(pages: DataFrame) -> DataFrame:
    """Rows of price tables whose cells hold exactly three text nodes: name, unit and price."""
    tables = H.elements(_nodes(), H.class_is("price-table pprtbl"))
    trs = H.elements(_nodes(), H.tag_is("tr"))
    rows = F.filter(
        F.transform(
            trs,
            lambda tr, i: F.struct(
                i.cast("int").alias("row_pos"),
                F.exists(tables, lambda t: (tr["pos"] > t["pos"]) & (tr["pos"] <= t["end_pos"])).alias("in_table"),
                H.texts_of_all(_nodes(), H.within(_nodes(), tr, H.tag_is("td"))).alias("cells"),
            ),
        ),
        lambda r: r["in_table"] & (F.size(r["cells"]) == 3),
    )
    out = pages.select("capture_id", *RUN, "final_url", F.explode(rows).alias("_r"))
    cells = F.col("_r.cells")
    return out.select(
        "capture_id",
        *RUN,
        "final_url",
        F.col("_r.row_pos").alias("row_pos"),
        clean_text(cells[0]).alias("name"),
        clean_text(cells[1]).alias("unit"),
        clean_text(cells[2]).alias("price_text"),
    ).filter((F.col("name") != "") & (F.col("price_text") != ""))


def price_table_records(rows: DataFrame) -> DataFrame:
    item = item_json(
        category=F.coalesce(F.col("category"), F.lit("")),
        product_code=F.col("name"),
        name=F.col("name"),
        stocks=F.array(entry(F.lit(MOSCOW), F.lit(0), extract_price(F.col("price_text")))),
        unit=F.when(F.col("unit") == "", F.lit(PIECE)).otherwise(F.col("unit")),
        currency=F.lit("RUB"),
        url=F.col("final_url"),
    )
    return rows.select("capture_id", "row_pos", *RUN, item.alias("item"))


# --- script_stock: stock inside a page script, price with currency --------------------------


def price_and_currency(text: Column) -> tuple[Column, Column]:
    """(price, currency) of a price text: two or more tokens give the first as price, the second as currency."""
    t = strip_ws(F.regexp_replace(F.coalesce(text, F.lit("")), " ", ""))
    tokens = F.split(t, r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]+")
    many = (t != "") & (F.size(tokens) >= 2)
    second = F.get(tokens, 1)
    currency = F.when(many, F.when(second.isin(ROUBLE_WORDS), F.lit("RUB")).otherwise(second)).otherwise(F.lit("RUB"))
    price = (
        F.when(F.coalesce(text, F.lit("")) == "", F.lit(0.0))
        .when(many, extract_price(F.get(tokens, 0)))
        .otherwise(extract_price(t))
    )
    return price, currency


def script_stock_fields(pages: DataFrame) -> DataFrame:
    """Price text, the stock script, code, name and unit of each script-stock page."""
    line_divs = H.elements(_nodes(), H.class_is("product_detail_info_block__line"))
    script = H.first(H.within_any(_nodes(), line_divs, H.tag_is("script")))
    articles = H.elements(_nodes(), H.both(H.tag_is("div"), H.has_class("product_detail_info_block__article")))

    code_span = H.first(H.within_any(_nodes(), articles, H.both(H.tag_is("span"), H.nth_child(2))))
    unit_text = _first_text(H.both(H.tag_is("span"), H.has_class("product_card__block_buy_measure")))
    return pages.select(
        "capture_id",
        *RUN,
        "final_url",
        F.coalesce(_first_text(H.both(H.tag_is("span"), H.has_class("product_card__block__new_price_product"))), F.lit("")).alias(
            "price_text"
        ),
        H.text(_nodes(), script).alias("script"),
        script.isNotNull().alias("has_script"),
        clean_text(H.text(_nodes(), code_span)).alias("code"),
        clean_text(_first_text(H.both(H.tag_is("h1"), H.has_class("product_detail_title")))).alias("name"),
        F.when(_nonempty(unit_text), clean_text(unit_text)).otherwise(F.lit(PIECE)).alias("unit"),
    )


def script_stocks(script: Column) -> Column:
    """Warehouse name and availability pairs from a stock script.

    Each pattern's matches are cut to their first half (rounded down), then paired by position
    up to the shorter list; a marker containing ``many`` means 10, any other 0.
    """
    names = F.regexp_extract_all(F.coalesce(script, F.lit("")), F.lit(r'data-store-selector="name">([^\n]*?)<'), 1)
    marks = F.regexp_extract_all(F.coalesce(script, F.lit("")), F.lit(r'data-store-selector="quantity" ([^\n]*?)<'), 1)
    names = F.slice(names, 1, F.floor(F.size(names) / 2).cast("int"))
    marks = F.slice(marks, 1, F.floor(F.size(marks) / 2).cast("int"))
    n = F.least(F.size(names), F.size(marks))
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.struct(
            F.element_at(names, i).alias("stock"),
            F.when(F.element_at(marks, i).contains("many"), F.lit(10)).otherwise(F.lit(0)).cast("bigint").alias("quantity"),
        ),
    )
    return F.when(n > 0, pairs).otherwise(F.array().cast("array<struct<stock:string,quantity:bigint>>"))


def script_stock_records(fields: DataFrame) -> DataFrame:
    price, currency = price_and_currency(F.col("price_text"))
    pairs = F.col("_pairs")
    item = item_json(
        category=F.coalesce(F.col("category"), F.lit("")),
        product_code=F.col("code"),
        name=F.col("name"),
        stocks=F.transform(pairs, lambda p: entry(p["stock"], p["quantity"], F.col("_price"))),
        unit=F.col("unit"),
        currency=currency,
        url=F.col("final_url"),
    )
    return (
        fields.withColumn("_pairs", script_stocks(F.col("script")))
        .withColumn("_price", price)
        .select("capture_id", F.lit(0).alias("pos"), *RUN, item.alias("item"))
    )


# --- spec_page: one card per page with a two-part price and a labelled table ----------------


def spec_page_fields(pages: DataFrame) -> DataFrame:
    """Offer, dimensions and identity of each specification-card page."""
    card = H.first(H.elements(_nodes(), H.both(H.tag_is("div"), H.has_class("cont_page"))))
    rub = H.text(_nodes(), H.first(H.within(_nodes(), card, H.both(H.tag_is("span"), H.has_class("rub")))))
    kop = H.text(_nodes(), H.first(H.within(_nodes(), card, H.both(H.tag_is("span"), H.has_class("kop")))))
    phil = clean_text(_first_text(H.both(H.tag_is("div"), H.id_is("phil_name_in_select"))))
    amounts = H.within(_nodes(), card, H.both(H.tag_is("div"), H.has_class("tovar_amount")))
    amount = H.first(H.within_any(_nodes(), amounts, H.both(H.tag_is("span"), H.has_class("amount"))))
    tables = H.within_any(
        _nodes(), H.elements(_nodes(), H.id_is("tab-1")), H.both(H.tag_is("table"), H.has_class("tables"))
    )

    def dimension(label: str) -> Column:
        tds = H.elements(_nodes(), H.tag_is("td"))
        labelled = H.first(
            F.filter(
                tds,
                lambda td: F.exists(
                    H.children(_nodes(), td, H.tag_is("strong")),
                    lambda s: F.coalesce(H.text(_nodes(), s) == label, F.lit(False)),
                ),
            )
        )
        after = F.filter(
            H.next_element_siblings(_nodes(), labelled),
            lambda sib: (sib["tag"] == "td") & (F.size(H.texts(_nodes(), sib)) > 0),
        )
        value = clean_text(H.text(_nodes(), H.first(after)))
        return F.when((F.size(tables) > 0) & labelled.isNotNull() & (value != ""), value)

    product = H.first(H.elements(_nodes(), H.both(H.tag_is("div"), H.id_is("product"))))
    name_h1 = H.first(H.within(_nodes(), card, H.both(H.tag_is("h1"), H.has_class("js_c1name"))))
    unit_boxes = H.elements(_nodes(), H.both(H.tag_is("div"), H.has_class("buy_wrapper-minimum")))
    unit = H.text(_nodes(), H.first(H.within_any(_nodes(), unit_boxes, H.both(H.tag_is("span"), H.has_class("nobr")))))
    both_parts = _nonempty(rub) & _nonempty(kop)
    return pages.select(
        "capture_id",
        *RUN,
        "final_url",
        card.isNotNull().alias("has_card"),
        rub.alias("rub"),
        kop.alias("kop"),
        F.when(both_parts, extract_price(F.concat(rub, kop))).otherwise(F.lit(0.0)).alias("price"),
        F.when(phil == "", F.lit(MAIN_WAREHOUSE)).otherwise(phil).alias("stock"),
        extract_quantity(F.coalesce(H.attr(amount, "data-initial_amount"), F.lit("0"))).alias("quantity"),
        *[dimension(lbl).alias(k) for k, lbl in SPEC_LABELS.items()],
        H.attr(product, "data-articul").alias("code"),
        clean_text(H.text(_nodes(), name_h1)).alias("name"),
        F.when(_nonempty(unit), clean_text(unit)).otherwise(F.lit(PIECE)).alias("unit"),
    )


def spec_page_records(fields: DataFrame) -> DataFrame:
    item = item_json(
        category=F.coalesce(F.col("category"), F.lit("")),
        product_code=F.col("code"),
        name=F.col("name"),
        stocks=F.array(entry(F.col("stock"), F.col("quantity"), F.col("price"))),
        unit=F.col("unit"),
        currency=F.lit("RUB"),
        weight=F.col("weight"),
        length=F.col("length"),
        width=F.col("width"),
        height=F.col("height"),
        url=F.col("final_url"),
    )
    return fields.filter("has_card").select("capture_id", F.lit(0).alias("pos"), *RUN, item.alias("item"))


def own_category() -> Column:
    """A listing's category: last breadcrumb, page heading, title before ' -', or URL segment.

    The first that exists wins and is cleaned afterwards, so a blank breadcrumb still wins.
    """
    crumbs = H.within_any(
        _nodes(), H.elements(_nodes(), H.both(H.tag_is("div"), H.has_class("breadcrumbs"))), H.tag_is("a")
    )
    crumb_texts = H.texts_of_all(_nodes(), crumbs)
    heading = _first_text(H.both(H.tag_is("h1"), H.has_class("page-title")))
    title = _first_text(H.tag_is("title"))
    segment = F.get(F.split(U.split_url(F.col("final_url"))["path"], "/"), 2)
    # Every run of letters starts with a capital, also after a digit: "3d-print" is "3D Print".
    runs = F.regexp_extract_all(F.translate(F.coalesce(segment, F.lit("")), "-", " "), F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    titled = F.array_join(F.transform(runs, F.initcap), "")
    category = (
        F.when(F.size(crumb_texts) > 0, F.element_at(crumb_texts, -1))
        .when(heading.isNotNull(), heading)
        .when(F.coalesce(title.contains("-"), F.lit(False)), F.substring_index(title, "-", 1))
        .when(_nonempty(segment), titled)
        .otherwise(F.lit(""))
    )
    return clean_text(category)


def page_category(pages: DataFrame) -> DataFrame:
    """Each page with its own category."""
    return pages.select("capture_id", *RUN, "final_url", own_category().alias("category"))


# --- variant_page: colour pages with tier prices --------------------------------------------


def variant_page_fields(pages: DataFrame) -> DataFrame:
    """Name, colour, tiers, unit labels, quantity and width of each colour page."""
    h1 = H.first(_texts_of(H.tag_is("h1")))
    price_els = H.elements(_nodes(), H.has_class("sz-full-price-prod"))
    price_text = H.first(H.texts_of_all(_nodes(), price_els))
    tiers = F.transform(
        F.filter(
            price_els,
            lambda e: _nonempty(H.attr(e, "priceid"))
            & _nonempty(H.attr(e, "price"))
            & number_text_to_double(H.attr(e, "price")).isNotNull(),
        ),
        lambda e: F.struct(H.attr(e, "priceid").alias("id"), number_text_to_double(H.attr(e, "price")).alias("value")),
    )
    key_texts, value_texts = block_texts()
    n = F.least(F.size(key_texts), F.size(value_texts))
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.struct(F.element_at(key_texts, i).alias("k"), F.element_at(value_texts, i).alias("v")))
    pairs = F.when(n > 0, pairs).otherwise(F.array().cast("array<struct<k:string,v:string>>"))
    width = strip_ws(H.first(F.transform(F.filter(pairs, lambda p: F.lower(p["k"]).contains("ширина")), lambda p: p["v"])))
    blocks = H.elements(_nodes(), H.class_is("sz-color-block sz-color-block-active"))
    colour_links = F.filter(
        _nodes(),
        lambda x: (x["tag"] == "a")
        & H.has_attr("uk-tooltip")(x)
        & F.exists(blocks, lambda b: (x["pos"] >= b["pos"]) & (x["pos"] <= b["end_pos"])),
    )
    colour = H.attr(H.first(colour_links), "uk-tooltip")
    units = F.slice(_texts_of(H.class_is("uk-position-relative uk-position-z-index")), 1, 2)
    qty_input = H.first(
        H.elements(_nodes(), H.both(H.tag_is("input"), H.attr_is("type", "number"), H.has_attr("max")))
    )
    qty_text = H.attr(qty_input, "max")
    variant_hrefs = F.transform(H.elements(_nodes(), H.has_class("desc-color-element")), lambda e: H.attr(e, "href"))
    return pages.select(
        "capture_id",
        *RUN,
        "final_url",
        h1.alias("h1"),
        price_text.alias("price_text"),
        tiers.alias("tiers"),
        width.alias("width"),
        F.when(_nonempty(colour), clean_text(colour)).otherwise(F.lit(STANDARD_COLOUR)).alias("colour"),
        units.alias("units"),
        F.when(_nonempty(qty_text), extract_quantity(qty_text)).otherwise(F.lit(0).cast("bigint")).alias("quantity"),
        variant_hrefs.alias("variant_hrefs"),
    )


def tier_value(tiers: Column, tier_id: Column) -> Column:
    """Last value given for a tier id (a repeated id keeps its first position)."""
    return F.try_element_at(F.filter(tiers, lambda t: t["id"] == tier_id), F.lit(-1))["value"]


def tier_prices(fields: DataFrame) -> DataFrame:
    """Main price, unit labels and tier stock entries of each colour page that has a heading."""
    tiers = F.col("tiers")
    first_id = F.try_element_at(F.array_distinct(F.transform(tiers, lambda t: t["id"])), F.lit(1))
    text_price = F.when(_nonempty(F.col("price_text")), extract_price(F.col("price_text"))).otherwise(F.lit(0.0))
    main = F.when((text_price == 0) & (F.size(tiers) > 0), tier_value(tiers, first_id)).otherwise(text_price)
    units = F.col("units")
    all_piece = F.forall(units, lambda u: strip_ws(u) == PER_PIECE)
    unit_is_list = (F.size(units) > 0) & ~all_piece
    unit = F.when(unit_is_list, F.transform(units, strip_ws)).otherwise(F.array(F.lit(PER_PIECE)))
    has_two = F.exists(tiers, lambda t: t["id"] == "1") & F.exists(tiers, lambda t: t["id"] == "2") & (F.size(units) >= 2)
    q = F.col("quantity")
    stocks = F.when(
        has_two,
        F.array(entry(F.lit(MOSCOW), q, tier_value(tiers, F.lit("1"))), entry(F.lit(MOSCOW), q, tier_value(tiers, F.lit("2")))),
    ).otherwise(F.array(entry(F.lit(MOSCOW), q, F.col("_main"))))
    return (
        fields.filter(_nonempty(F.col("h1")))
        .withColumn("_main", main)
        .select(
            "*",
            F.col("_main").alias("price"),
            is_price_on_request(F.coalesce(F.col("price_text"), F.lit(""))).alias("on_request"),
            unit.alias("unit"),
            unit_is_list.alias("unit_is_list"),
            stocks.alias("stocks"),
        )
        .drop("_main")
    )


def variant_page_records(tiered: DataFrame) -> DataFrame:
    name = F.concat(
        clean_text(F.col("h1")),
        F.when(F.col("on_request"), F.lit(ON_REQUEST_SUFFIX)).otherwise(F.lit("")),
        F.lit(" ("),
        F.col("colour"),
        F.lit(")"),
    )
    unit = F.when(F.col("unit_is_list"), F.col("unit").cast("variant")).otherwise(F.col("unit")[0].cast("variant"))
    item = item_json(
        category=F.coalesce(F.col("category"), F.lit("")),
        product_code=clean_text(name),
        name=name,
        stocks=F.col("stocks"),
        unit=unit,
        currency=F.lit("RUB"),
        weight=F.lit(None).cast("string"),
        length=F.lit(None).cast("string"),
        width=F.when(_nonempty(F.col("width")), F.col("width")),
        height=F.lit(None).cast("string"),
        url=F.col("final_url"),
    )
    return tiered.select("capture_id", F.lit(0).alias("pos"), *RUN, item.alias("item"))


def variant_links(tiered: DataFrame) -> DataFrame:
    """Non-empty links to a product's other colours, from pages that gave an item."""
    rows = tiered.select("capture_id", *RUN, "final_url", F.posexplode("variant_hrefs").alias("pos", "href"))
    rows = rows.filter(_nonempty(F.col("href")))
    url = U.resolve_url(F.col("final_url"), F.col("href"))
    return rows.select(
        "capture_id", *RUN, F.col("pos").cast("int").alias("pos"), "href", url.alias("url"), U.url_key(url).alias("url_key")
    )


# --- links found on pages of every layout ---------------------------------------------------


def _links_in(scope: H.Pred, link: H.Pred = H.both(H.tag_is("a"), H.has_attr("href"))) -> Column:
    return H.within_any(_nodes(), H.elements(_nodes(), scope), link)


def _anchor(e: Column) -> Column:
    """First descendant text of a link, untrimmed."""
    return H.first(H.all_texts(_nodes(), e))


def _link(e: Column, role: str, anchor: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), H.attr(e, "href").alias("href"), anchor.alias("anchor"))


def next_after_active(nodes: Column) -> Column:
    """The first link in the list item that follows the active one."""
    active = H.first(H.elements(nodes, H.both(H.tag_is("li"), H.class_is("uk-active"))))
    following = H.first(F.filter(H.next_element_siblings(nodes, active), lambda s: s["tag"] == "li"))
    return H.first(H.within(nodes, following, H.both(H.tag_is("a"), H.has_attr("href"))))


def layout_links(layout: str) -> Column:
    """Array of (role, href, anchor) structs of one page of ``layout``, in document order per role."""
    a_href = H.both(H.tag_is("a"), H.has_attr("href"))
    if layout == "price_table":
        cats = H.elements(_nodes(), H.both(a_href, lambda n: H.attr(n, "href").startswith("/price/")))
        prods = _links_in(H.class_is("price-table price-table-images"))
        return F.concat(
            F.transform(cats, lambda e: _link(e, "category", F.coalesce(H.text(_nodes(), H.first(H.within(_nodes(), e, H.tag_is("span")))), F.lit("")))),
            F.transform(prods, lambda e: _link(e, "product", _anchor(e))),
        )
    if layout == "spec_page":
        boxes = H.within_any(_nodes(), H.elements(_nodes(), H.id_is("catalog")), H.both(H.tag_is("div"), H.has_class("box")))
        firsts = F.filter(
            F.transform(boxes, lambda b: H.first(H.within(_nodes(), b, H.tag_is("a")))), lambda e: e.isNotNull()
        )
        subs = _links_in(
            H.both(H.tag_is("li"), H.has_class("dropdown")),
        )
        subs = F.filter(
            subs,
            lambda e: F.exists(
                H.elements(_nodes(), H.both(H.tag_is("div"), H.has_class("filter_b"), H.has_class("filter_b_catalog"))),
                lambda d: (e["pos"] > d["pos"]) & (e["pos"] <= d["end_pos"]),
            ),
        )
        contents = H.elements(_nodes(), H.both(H.tag_is("div"), H.has_class("content")))
        prods = F.filter(
            _links_in(H.both(H.tag_is("div"), H.has_class("box"))),
            lambda e: F.exists(contents, lambda c: (e["pos"] > c["pos"]) & (e["pos"] <= c["end_pos"])),
        )
        nxt = H.within_any(_nodes(), H.elements(_nodes(), H.both(H.tag_is("div"), H.has_class("paginator"))), H.both(a_href, H.has_class("next")))
        return F.concat(
            F.transform(firsts, lambda e: _link(e, "category", strip_ws(F.coalesce(H.text(_nodes(), e), F.lit(""))))),
            F.transform(subs, lambda e: _link(e, "subcategory", _anchor(e))),
            F.transform(prods, lambda e: _link(e, "product", _anchor(e))),
            F.transform(F.slice(nxt, 1, 1), lambda e: _link(e, "next", _anchor(e))),
        )
    if layout == "variant_page":
        buttons = H.elements(_nodes(), H.has_class("uk-button"))
        cats = F.filter(
            _nodes(),
            lambda n: a_href(n) & F.exists(buttons, lambda b: (n["pos"] >= b["pos"]) & (n["pos"] <= b["end_pos"])),
        )
        prods = _links_in(H.class_is("sz-cards-bottom sz-cards-bottom-new"))
        nxt = next_after_active(_nodes())
        colours = H.elements(_nodes(), H.both(H.has_class("desc-color-element"), H.has_attr("href")))
        return F.concat(
            F.transform(cats, lambda e: _link(e, "category", clean_text(_anchor(e)))),
            F.transform(prods, lambda e: _link(e, "product", _anchor(e))),
            F.transform(F.filter(F.array(nxt), lambda e: e.isNotNull()), lambda e: _link(e, "next", _anchor(e))),
            F.transform(colours, lambda e: _link(e, "variant", _anchor(e))),
        )
    if layout == "script_stock":
        cats = H.elements(_nodes(), H.both(a_href, H.has_class("block_main_left_menu__link")))
        prods = H.elements(_nodes(), H.both(H.has_class("product-card-inner__stickers"), H.has_attr("href")))
        return F.concat(
            F.transform(cats, lambda e: _link(e, "category", strip_ws(F.coalesce(H.attr(e, "title"), F.lit(""))))),
            F.transform(prods, lambda e: _link(e, "product", _anchor(e))),
        )
    if layout == "offer_feed":
        cats = H.elements(_nodes(), H.both(a_href, H.has_class("card-header")))
        prods = _links_in(H.class_is("catalog-section card"))
        return F.concat(
            F.transform(cats, lambda e: _link(e, "category", _anchor(e))),
            F.transform(prods, lambda e: _link(e, "product", _anchor(e))),
        )
    raise ValueError(f"no link rules for layout {layout!r}")


HTML_LAYOUTS = ["price_table", "spec_page", "variant_page", "script_stock", "offer_feed"]


def page_links(pages: DataFrame) -> DataFrame:
    """Links of every HTML page by its layout's rules, resolved against the page's final URL.

    ``pages`` carries ``layout`` and ``nodes``; all layouts are handled in the same pass.
    """
    empty = F.array().cast("array<struct<role:string,href:string,anchor:string>>")
    links = empty
    for layout in HTML_LAYOUTS:
        links = F.when(F.col("layout") == layout, layout_links(layout)).otherwise(links)
    rows = pages.select("capture_id", *RUN, "final_url", F.posexplode(links).alias("pos", "_l"))
    base = F.coalesce(F.col("final_url"), F.lit(""))
    url = U.resolve_url(base, F.col("_l.href"))
    return rows.select(
        "capture_id",
        *RUN,
        F.col("pos").cast("int").alias("pos"),
        F.col("_l.role").alias("role"),
        F.col("_l.href").alias("href"),
        url.alias("url"),
        U.url_key(url).alias("url_key"),
        F.col("_l.anchor").alias("anchor"),
    )


def root_categories(layout: str) -> Column:
    """Array of (category, href) of a catalog root page of ``layout``, names cleaned as it does."""
    link = H.tag_is("a")

    def named(category: Column, href: Column) -> Column:
        return F.struct(category.alias("category"), href.alias("href"))

    def filled(links: Column) -> Column:
        return F.filter(links, lambda e: _nonempty(H.attr(e, "href")))

    if layout == "price_table":
        links = H.elements(_nodes(), H.both(link, lambda n: H.attr(n, "href").startswith("/price/")))

        def name(e: Column) -> Column:
            spans = H.within(_nodes(), e, H.tag_is("span"))
            return F.coalesce(H.first(H.texts_of_all(_nodes(), spans)), F.lit(""))

        return F.transform(links, lambda e: named(name(e), H.attr(e, "href")))
    if layout == "spec_page":
        catalog = H.elements(_nodes(), H.both(H.tag_is("div"), H.id_is("catalog")))
        boxes = H.within_any(_nodes(), catalog, H.both(H.tag_is("div"), H.has_class("box")))
        found = F.transform(
            boxes,
            lambda b: named(
                strip_ws(H.first(H.texts_of_all(_nodes(), H.within(_nodes(), b, link)))),
                H.attr(H.first(H.within(_nodes(), b, H.both(link, H.has_attr("href")))), "href"),
            ),
        )
        return F.filter(found, lambda c: c["category"].isNotNull())
    if layout == "variant_page":
        buttons = H.elements(_nodes(), H.has_class("uk-button"))
        links = F.filter(
            H.span_of(_nodes(), buttons),
            lambda n: (n["tag"] == "a") & F.exists(buttons, lambda b: (n["pos"] >= b["pos"]) & (n["pos"] <= b["end_pos"])),
        )
        hrefs = F.transform(F.filter(links, H.has_attr("href")), lambda e: H.attr(e, "href"))
        texts = F.slice(H.texts_of_all(_nodes(), links), F.lit(1), F.size(hrefs))
        return F.transform(texts, lambda t, i: named(clean_text(t), F.get(hrefs, i)))
    if layout == "script_stock":
        links = filled(H.elements(_nodes(), H.both(link, H.has_class("block_main_left_menu__link"))))
        return F.transform(links, lambda e: named(strip_ws(F.coalesce(H.attr(e, "title"), F.lit(""))), H.attr(e, "href")))
    if layout == "offer_feed":
        links = filled(H.elements(_nodes(), H.both(link, H.has_class("card-header"))))
        found = F.transform(links, lambda e: named(_anchor(e), H.attr(e, "href")))
        return F.filter(found, lambda c: ~F.coalesce(c["category"].isin(EXCLUDED_CATEGORIES), F.lit(False)))
    raise ValueError(f"no category rules for layout {layout!r}")


def category_links(pages: DataFrame, mapping: DataFrame) -> DataFrame:
    """Category names and URLs of catalog root pages, in page order.

    ``pages`` carries ``layout`` and ``nodes``.  Price-list names go through ``mapping``.
    """
    found = F.array().cast("array<struct<category:string,href:string>>")
    for layout in HTML_LAYOUTS:
        found = F.when(F.col("layout") == layout, root_categories(layout)).otherwise(found)
    rows = pages.select("capture_id", *RUN, "layout", "final_url", F.posexplode(found).alias("pos", "_c"))
    rows = rows.select("*", F.col("_c.category").alias("_name")).withColumnRenamed("layout", "_layout")
    category = F.when(F.col("_layout") == "price_table", F.col("category")).otherwise(F.col("_name"))
    return rename_categories(rows, mapping).select(
        "capture_id",
        F.col("pos").cast("int").alias("pos"),
        *RUN,
        category.alias("category"),
        U.resolve_url(F.col("final_url"), F.coalesce(F.col("_c.href"), F.lit(""))).alias("url"),
    )
