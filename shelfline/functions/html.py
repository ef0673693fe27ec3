"""Selecting from node arrays (see :mod:`shelfline.sources.html_nodes`) with Column expressions.

Rules are Column predicates over one node (``n.tag``, ``n.attrs``), so there is no selector
language: ``elements(nodes, tag_is('span') & has_class('rub'))`` is the CSS ``span.rub``.
Because ``nodes[i].pos == i``, the subtree of an element is one ``slice``, and scoped searches
never scan the whole page twice.

"Text" of an element is its first direct text node, as in ``::text`` selectors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.once import once
from shelfline.functions.text import clean_text

Pred = Callable[[Column], Column]


def tag_is(tag: str) -> Pred:
    return lambda n: n["tag"] == tag


def attr(n: Column, name: str) -> Column:
    return n["attrs"].getItem(name)


def has_attr(name: str) -> Pred:
    return lambda n: F.coalesce(F.map_contains_key(n["attrs"], F.lit(name)), F.lit(False))


def has_class(token: str) -> Pred:
    """Class attribute contains ``token`` as one of its white-space separated tokens.

    The attribute's white-space characters become spaces and it is padded with one on each
    side, so a token match is a plain substring test: no regex and no array per node.
    """
    padded = f" {token} "
    return lambda n: F.coalesce(
        F.concat(F.lit(" "), F.translate(attr(n, "class"), "\t\n\r\f", "    "), F.lit(" ")).contains(padded),
        F.lit(False),
    )


def class_is(value: str) -> Pred:
    """The whole class attribute equals ``value`` exactly."""
    return lambda n: F.coalesce(attr(n, "class") == value, F.lit(False))


def id_is(value: str) -> Pred:
    return lambda n: F.coalesce(attr(n, "id") == value, F.lit(False))


def attr_is(name: str, value: str) -> Pred:
    return lambda n: F.coalesce(attr(n, name) == value, F.lit(False))


def both(*preds: Pred) -> Pred:
    def p(n: Column) -> Column:
        out = preds[0](n)
        for q in preds[1:]:
            out = out & q(n)
        return out

    return p


def is_element(n: Column) -> Column:
    return n["tag"].isNotNull()


def is_text(n: Column) -> Column:
    return n["tag"].isNull()


def elements(nodes: Column, pred: Pred) -> Column:
    """All elements of the page matching ``pred``, in document order."""
    return F.filter(nodes, lambda n: is_element(n) & F.coalesce(pred(n), F.lit(False)))


def first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def subtree(nodes: Column, el: Column) -> Column:
    """The descendants of ``el`` (empty when ``el`` is null)."""
    below = once(el, lambda e: F.slice(nodes, e["pos"] + 2, F.greatest(e["end_pos"] - e["pos"], F.lit(0))))
    return F.coalesce(below, F.array().cast(nodes_type_hint()))


def nodes_type_hint() -> str:
    from shelfline.sources.html_nodes import NODE_TYPE

    return NODE_TYPE


def within(nodes: Column, el: Column, pred: Pred) -> Column:
    """Elements inside ``el`` matching ``pred``."""
    return elements(subtree(nodes, el), pred)


def span_of(nodes: Column, els: Column) -> Column:
    """The nodes from the first of ``els`` to the end of the subtree that ends last.

    ``els`` is in document order, so every descendant of any of them lies in this slice;
    searches scoped to ``els`` scan it instead of the whole page.  Empty when ``els`` is.
    """

    def span(scopes: Column) -> Column:
        lo = first(scopes)["pos"]
        hi = F.array_max(F.transform(scopes, lambda e: e["end_pos"]))
        return F.slice(nodes, lo + 1, F.greatest(hi - lo + 1, F.lit(1)))

    return F.coalesce(once(els, span), F.array().cast(nodes_type_hint()))


def within_any(nodes: Column, scopes: Column, pred: Pred) -> Column:
    """Elements matching ``pred`` inside any of ``scopes`` (document order, no repeats)."""
    return once(
        scopes,
        lambda found: F.filter(
            span_of(nodes, found),
            lambda n: is_element(n)
            & F.coalesce(pred(n), F.lit(False))
            & F.exists(found, lambda s: (n["pos"] > s["pos"]) & (n["pos"] <= s["end_pos"])),
        ),
    )


def children(nodes: Column, el: Column, pred: Pred | None = None) -> Column:
    kids = once(el, lambda e: F.filter(subtree(nodes, e), lambda n: n["parent_pos"] == e["pos"]))
    if pred is None:
        return kids
    return F.filter(kids, lambda n: is_element(n) & F.coalesce(pred(n), F.lit(False)))


def texts(nodes: Column, el: Column) -> Column:
    """Direct text nodes of ``el`` as strings, in order."""
    own = once(el, lambda e: F.filter(subtree(nodes, e), lambda n: is_text(n) & (n["parent_pos"] == e["pos"])))
    return F.transform(own, lambda n: n["text"])


def all_texts(nodes: Column, el: Column) -> Column:
    """Every descendant text node of ``el`` as strings, in order."""
    return F.transform(F.filter(subtree(nodes, el), is_text), lambda n: n["text"])


def text(nodes: Column, el: Column) -> Column:
    """First direct text node of ``el``; null when it has none or ``el`` is null."""
    return first(texts(nodes, el))


def texts_of_all(nodes: Column, els: Column) -> Column:
    """Direct text nodes of every element in ``els``, flattened in document order."""
    own = once(
        els,
        lambda found: F.filter(
            span_of(nodes, found), lambda n: is_text(n) & F.exists(found, lambda e: n["parent_pos"] == e["pos"])
        ),
    )
    return F.transform(own, lambda n: n["text"])


def next_element_siblings(nodes: Column, el: Column) -> Column:
    """Element siblings after ``el``, in order."""
    return once(
        el,
        lambda e: F.filter(
            F.slice(nodes, e["end_pos"] + 2, F.size(nodes)), lambda n: is_element(n) & (n["parent_pos"] == e["parent_pos"])
        ),
    )


def says(words: str, nodes: Column | None = None) -> Pred:
    """All text inside the element, white space tidied, is ``words``.  ``nodes`` defaults to the page's column."""
    return lambda n: clean_text(F.array_join(all_texts(F.col("nodes") if nodes is None else nodes, n), " ")) == words


def rebased(nodes: Column, el: Column) -> Column:
    """``el`` and its descendants as a node array of their own, with ``el`` at position 0."""
    own = F.slice(nodes, el["pos"] + 1, el["end_pos"] - el["pos"] + 1)
    places = ("pos", "end_pos", "parent_pos")
    return F.transform(own, lambda n: F.struct(*[(n[p] - el["pos"]).alias(p) for p in places], *[n[c].alias(c) for c in ("tag", "attrs", "text")]))


def attr_of(el: Column, name: str) -> Column:
    return attr(el, name)


def nth_child(k: int, nodes: Column | None = None) -> Pred:
    """The element is the ``k``-th element child of its parent (CSS ``:nth-child(k)``).

    ``nodes`` defaults to the page's ``nodes`` column.
    """

    def p(n: Column) -> Column:
        arr = F.col("nodes") if nodes is None else nodes
        before = F.slice(arr, n["parent_pos"] + 2, F.greatest(n["pos"] - n["parent_pos"] - 1, F.lit(0)))
        return F.size(F.filter(before, lambda e: is_element(e) & (e["parent_pos"] == n["parent_pos"]))) == k - 1

    return p
