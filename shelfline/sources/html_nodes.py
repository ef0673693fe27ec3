"""HTML pages to node arrays: the one step that runs Python, once per page.

``with_nodes`` adds a ``nodes`` column to a table of pages with ``mapInArrow``: each body is
parsed leniently with the standard library's ``html.parser`` (void elements, unclosed ``p``,
``li``, ``td``, ``tr`` and stray end tags repaired) into a pre-order array of nodes::

    pos INT          position in the array (pre-order), the document itself is 0
    end_pos INT      position of the last descendant (== pos for leaves)
    parent_pos INT   position of the parent element (null for the document)
    tag STRING       lower-cased element name; null for a text node
    attrs MAP        element attributes (first occurrence wins)
    text STRING      text of a text node; null for an element

With pre-order positions, "descendant of a" is ``a.pos < n.pos <= a.end_pos`` and "direct child"
is ``n.parent_pos = a.pos`` (after Grust, *Accelerating XPath Location Steps*, SIGMOD 2002), so
all selection afterwards is ordinary Spark column logic, see :mod:`shelfline.functions.html`.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

NODE_TYPE = (
    "array<struct<pos:int,end_pos:int,parent_pos:int,tag:string,"
    "attrs:map<string,string>,text:string>>"
)

_ARROW_NODE = pa.list_(
    pa.struct(
        [
            ("pos", pa.int32()),
            ("end_pos", pa.int32()),
            ("parent_pos", pa.int32()),
            ("tag", pa.string()),
            ("attrs", pa.map_(pa.string(), pa.string())),
            ("text", pa.string()),
        ]
    )
)

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "keygen",
}
# Start tags that close an open <p>, as in the HTML parsing rules.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul", "li",
}
# An open element of the key is closed by a new start tag of any of these.
IMPLIED_END = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option", "optgroup"},
    "td": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "tr": {"tr", "tbody", "thead", "tfoot"},
    "p": CLOSES_P,
}
# For each start tag the elements that it closes.
CLOSED_BY = {tag: [name for name, ends in IMPLIED_END.items() if tag in ends] for tag in set().union(*IMPLIED_END.values())}
# Tags that place rows and cells see no further than their own table; all others stop at a cell or
# list too, for start tags, and at a cell for end tags.
TABLE_PARTS = {"table", "tr", "td", "th", "tbody", "thead", "tfoot"}
CELLS = {"td", "th", "caption", "table", "button"}
LISTS = {"ul", "ol", "dl", "select"}
# A tag that the page's end cuts off.
CUT_TAG = re.compile(r"<[/!?a-zA-Z][^>]*\Z")
# Pages are returned in batches of this many.
PAGES_PER_BATCH = 64


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = [
            {"pos": 0, "end_pos": 0, "parent_pos": None, "tag": "#document", "attrs": [], "text": None}
        ]
        self.stack: list[int] = [0]
        # Depths of the open elements of each tag, so that a deeply nested page isn't searched at every tag.
        self.open: defaultdict[str, list[int]] = defaultdict(list)
        self.apart = False

    def _close_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            node = self.nodes[self.stack.pop()]
            node["end_pos"] = len(self.nodes) - 1
            if self.stack:
                self.open[node["tag"]].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element of these tags, else 0."""
        return max((self.open[tag][-1] for tag in tags if self.open[tag]), default=0)

    def _close_implied(self, tag: str) -> None:
        closed = CLOSED_BY.get(tag)
        if not closed:
            return
        limits = {"table"} if tag in TABLE_PARTS - {"table"} else CELLS | LISTS
        limit = self._innermost(limits.difference(closed))
        within = [depths[at] for depths in map(self.open.__getitem__, closed) if (at := bisect_right(depths, limit)) < len(depths)]
        if within:
            self._close_to(min(within))

    def _add(self, tag: str | None, attrs, text: str | None) -> int:
        pos = len(self.nodes)
        seen: dict[str, str] = {}
        for k, v in attrs or []:
            if k not in seen:
                seen[k] = "" if v is None else v
        self.nodes.append(
            {
                "pos": pos,
                "end_pos": pos,
                "parent_pos": self.stack[-1],
                "tag": tag,
                "attrs": list(seen.items()) if tag is not None else [],
                "text": text,
            }
        )
        return pos

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        pos = self._add(tag, attrs, None)
        if tag not in VOID:
            self.open[tag].append(len(self.stack))
            self.stack.append(pos)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        self._add(tag, attrs, None)

    def handle_endtag(self, tag):
        limits = {"table"} if tag in TABLE_PARTS else CELLS
        if self.open[tag] and self.open[tag][-1] > self._innermost(limits - {tag}):
            self._close_to(self.open[tag][-1])

    def handle_data(self, data):
        last = self.nodes[-1]
        if last["text"] is not None and last["parent_pos"] == self.stack[-1] and not self.apart:
            last["text"] += data
        elif data:
            self._add(None, None, data)
        self.apart = False

    def handle_comment(self, data):
        """A comment keeps the texts on its two sides apart."""
        self.apart = True

    def parse_marked_section(self, i, report=1):
        """A declaration such as ``<![ x ]>`` is a comment up to its first ``>``."""
        self.apart = True
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def finish(self) -> list[dict]:
        if self.cdata_elem is None:
            self.rawdata = CUT_TAG.sub("", self.rawdata)
        else:  # the page ends within a script, whose text has no tags
            rest, self.rawdata = self.rawdata, ""
            self.handle_data(rest)
        self.close()
        self._close_to(0)
        return self.nodes


def parse_html(body: str | None) -> list[dict] | None:
    """Node array of one page; null body gives null."""
    if body is None:
        return None
    builder = _TreeBuilder()
    builder.feed(body)
    return builder.finish()


def _batches(batches: Iterator[pa.RecordBatch], body_col: str) -> Iterator[pa.RecordBatch]:
    for batch in (
        whole.slice(start, PAGES_PER_BATCH) for whole in batches for start in range(0, whole.num_rows, PAGES_PER_BATCH)
    ):
        bodies = batch.column(batch.schema.get_field_index(body_col)).to_pylist()
        nodes = pa.array([parse_html(b) for b in bodies], type=_ARROW_NODE)
        keep = [i for i, f in enumerate(batch.schema) if f.name != body_col]
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in keep] + [nodes],
            names=[batch.schema.field(i).name for i in keep] + ["nodes"],
        )


def with_nodes(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Replace the HTML ``body`` column of ``pages`` with its ``nodes`` array.

    Select only the columns the later steps need before calling this: they pass through the
    Python worker unchanged, and filters cannot be pushed through it.
    """
    # Ship this module's parser with the task, so executors need no copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fields = [f for f in pages.schema.fields if f.name != body_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    schema = f"{ddl}, nodes {NODE_TYPE}" if ddl else f"nodes {NODE_TYPE}"
    return pages.mapInArrow(lambda it: _batches(it, body_col), schema)
