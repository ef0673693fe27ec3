"""User extension points: field rules for new page layouts, and ordered item stages.

A new supplier layout needs no new code path: its fields are :class:`FieldRule` values (Column
predicates over page nodes), :func:`extract_fields` turns a page table into columns with them,
and :func:`custom_layout_records` builds raw item records that go through the same validation
as the built-in layouts.  :func:`apply_stages` runs user map and filter stages over a table in
ascending priority, with per-source overrides, as chained ``DataFrame.transform`` calls.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import html as H
from shelfline.functions.text import clean_text, extract_price, extract_quantity


def _nodes() -> Column:
    """The page node array column."""
    return F.col("nodes")


@dataclass(frozen=True)
class FieldRule:
    """One column taken from a page.

    ``match`` selects elements; ``scope`` (optional) keeps only those inside a matching element;
    ``beside`` (optional) describes a label, and the rule takes the first matching sibling after each
    label, such as the table cell next to "Weight"; ``attr`` reads that attribute instead of the element's direct text; ``all`` returns every
    value in document order instead of the first.
    """

    name: str
    match: H.Pred
    attr: str | None = None
    all: bool = False
    scope: H.Pred | None = None
    beside: H.Pred | None = None


def rule_column(rule: FieldRule) -> Column:
    def found(match: H.Pred) -> Column:
        if rule.scope is None:
            return H.elements(_nodes(), match)
        return H.within_any(_nodes(), H.elements(_nodes(), rule.scope), match)

    if rule.beside is None:
        els = found(rule.match)
    else:
        after = F.transform(found(rule.beside), lambda label: H.first(H.elements(H.next_element_siblings(_nodes(), label), rule.match)))
        els = F.filter(after, lambda e: e.isNotNull())
    if rule.attr is not None:
        values = F.transform(F.filter(els, H.has_attr(rule.attr)), lambda e: H.attr(e, rule.attr))
    else:
        values = H.texts_of_all(_nodes(), els)
    return values if rule.all else H.first(values)


def extract_fields(pages: DataFrame, rules: list[FieldRule], keys: list[str]) -> DataFrame:
    """One column per rule for every page (``pages`` carries a ``nodes`` column)."""
    return pages.select(*keys, *[rule_column(r).alias(r.name) for r in rules])


@dataclass(frozen=True)
class LayoutRules:
    """Field rules of a supplier layout, with one warehouse entry for each item.

    ``item`` marks the elements that hold one item each; the other rules then see only that element and
    what is in it.  Without it a page is one item.  ``category`` replaces the page's own category, and
    ``extra`` rules add fields of the item under their names, such as weight or length.

    ``price`` and ``quantity`` rules read free text, converted with the usual price and digit
    rules; a missing unit falls back to the piece unit, a missing warehouse to ``default_stock``.
    """

    code: FieldRule
    name: FieldRule
    price: FieldRule
    unit: FieldRule | None = None
    quantity: FieldRule | None = None
    stock: FieldRule | None = None
    default_stock: str = "Основной"  # main warehouse
    currency: str = "RUB"
    extra: list[FieldRule] = field(default_factory=list)
    item: H.Pred | None = None
    category: FieldRule | None = None


def custom_layout_records(pages: DataFrame, rules: LayoutRules) -> DataFrame:
    """Raw item records (JSON text) of a rule-described layout, in page order.

    ``pages`` carries ``nodes`` and may carry ``category``.  Fields without a value are null.
    """
    own = F.col("category") if "category" in pages.columns else F.lit("")
    pages = pages.select("capture_id", "source", "run_id", "final_url", own.alias("category"), "nodes")
    if rules.item is None:
        pages = pages.withColumn("pos", F.lit(0))
    else:
        found = pages.select("*", F.posexplode(H.elements(_nodes(), rules.item)).alias("pos", "_item"))
        pages = found.withColumn("nodes", H.rebased(_nodes(), F.col("_item"))).drop("_item")
    category = clean_text(rule_column(rules.category)) if rules.category else F.col("category")
    unit = clean_text(rule_column(rules.unit)) if rules.unit else F.lit("")
    qty = extract_quantity(rule_column(rules.quantity)) if rules.quantity else F.lit(0).cast("bigint")
    stock = clean_text(rule_column(rules.stock)) if rules.stock else F.lit("")
    entry = F.struct(
        F.when(stock == "", F.lit(rules.default_stock)).otherwise(stock).alias("stock"),
        qty.alias("quantity"),
        extract_price(rule_column(rules.price)).alias("price"),
    )
    item = F.struct(
        F.coalesce(category, F.lit("")).alias("category"),
        clean_text(rule_column(rules.code)).alias("product_code"),
        clean_text(rule_column(rules.name)).alias("name"),
        F.array(entry).alias("stocks"),
        F.when(unit == "", F.lit("шт")).otherwise(unit).alias("unit"),
        F.lit(rules.currency).alias("currency"),
        F.col("final_url").alias("url"),
        *[rule_column(rule).alias(rule.name) for rule in rules.extra],
    )
    return pages.select(
        "capture_id",
        F.col("pos").cast("int").alias("pos"),
        "source",
        "run_id",
        F.to_json(item, {"ignoreNullFields": "false"}).alias("item"),
    )


@dataclass(frozen=True)
class Stage:
    """A map or filter step over items.

    ``priority`` orders stages (ascending).  ``overrides`` maps a source to its own priority,
    or to ``None`` to skip the stage for that source.
    """

    name: str
    priority: int
    fn: Callable[[DataFrame], DataFrame]
    overrides: dict[str, int | None] = field(default_factory=dict)


def apply_stages(df: DataFrame, stages: list[Stage], source_col: str = "source") -> DataFrame:
    """Run stages in ascending priority; per-source overrides reorder or skip a stage for a source.

    Sources with the same order of stages go through them together, so ``df`` is read once for each
    different order.  Stages must keep the schema and look at one row at a time (map and filter steps).
    """

    def order(source: str | None) -> tuple[int, ...]:
        placed = [(stage.overrides.get(source, stage.priority), number) for number, stage in enumerate(stages)]
        return tuple(number for _, number in sorted(p for p in placed if p[0] is not None))

    def run(rows: DataFrame, numbers: tuple[int, ...]) -> DataFrame:
        return reduce(lambda out, number: out.transform(stages[number].fn), numbers, rows)

    usual = order(None)
    special: dict[tuple[int, ...], list[str]] = {}
    for source in sorted({name for stage in stages for name in stage.overrides}):
        if order(source) != usual:
            special.setdefault(order(source), []).append(source)
    if not special:
        return run(df, usual)
    named = F.coalesce(F.col(source_col).isin([name for names in special.values() for name in names]), F.lit(False))
    parts = [run(df.filter(F.col(source_col).isin(names)), numbers) for numbers, names in special.items()]
    return reduce(DataFrame.unionByName, parts, run(df.filter(~named), usual))
