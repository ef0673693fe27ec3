"""Field rules and layouts described by them, on small made-up pages."""

from __future__ import annotations

import json

from shelfline.functions import html as H
from shelfline.operators import custom as C
from shelfline.sources.html_nodes import with_nodes

PAGES = "capture_id bigint, source string, run_id string, final_url string, body string"
CARDS = """
<h2>Glass</h2>
<div class="card" id="c1"><b>Pane</b><i>10,5 p</i><table><tr><td> Weight </td><td>2 kg</td></tr><tr><td>Width</td><td></td></tr></table></div>
<div class="card" id="c2"><b>Rod</b><i>3</i><span class="cat">Metal</span></div><b>not an item</b>
"""


def pages(spark, *bodies):
    return with_nodes(spark.createDataFrame([(n, "s", "r", "https://x.example/p", body) for n, body in enumerate(bodies)], PAGES))


def test_rules_take_first_all_attribute_scoped_and_labelled_values(spark):
    rules = [
        C.FieldRule("name", H.tag_is("b")),
        C.FieldRule("names", H.tag_is("b"), all=True),
        C.FieldRule("ids", H.has_class("card"), attr="id", all=True),
        C.FieldRule("inner", H.tag_is("b"), all=True, scope=H.has_class("card")),
        C.FieldRule("weight", H.tag_is("td"), beside=H.both(H.tag_is("td"), H.says("Weight"))),
        C.FieldRule("height", H.tag_is("td"), beside=H.both(H.tag_is("td"), H.says("Height"))),
    ]
    full, empty = C.extract_fields(pages(spark, CARDS, ""), rules, ["capture_id"]).orderBy("capture_id").collect()
    assert tuple(full)[1:] == ("Pane", ["Pane", "Rod", "not an item"], ["c1", "c2"], ["Pane", "Rod"], "2 kg", None)
    assert tuple(empty)[1:] == (None, [], [], [], None, None)


def test_each_marked_element_gives_one_item(spark):
    rules = C.LayoutRules(
        code=C.FieldRule("code", H.has_class("card"), attr="id"),
        name=C.FieldRule("name", H.tag_is("b")),
        price=C.FieldRule("price", H.tag_is("i")),
        item=H.has_class("card"),
        category=C.FieldRule("category", H.has_class("cat")),
        extra=[C.FieldRule("weight", H.tag_is("td"), beside=H.says("Weight"))],
    )
    found = C.custom_layout_records(pages(spark, CARDS, "<p>no card</p>"), rules).orderBy("pos").collect()
    items = [json.loads(row["item"]) for row in found]
    assert [(i["product_code"], i["name"], i["stocks"][0]["price"], i["category"], i["weight"]) for i in items] == [
        ("c1", "Pane", 10.5, "", "2 kg"), ("c2", "Rod", 3.0, "Metal", None)
    ]


def test_parse_time_grows_with_the_depth_of_a_page():
    from shelfline.sources.html_nodes import parse_html

    nodes = parse_html("<div>" * 60_000 + "deep")
    assert (nodes[60_000]["parent_pos"], nodes[1]["end_pos"], nodes[-1]["text"]) == (59_999, 60_001, "deep")


def test_tags_close_what_they_end_and_nothing_beyond_their_cell_or_list():
    from shelfline.sources.html_nodes import parse_html

    def shape(body):
        nodes = parse_html(body)
        return [(n["tag"] or n["text"], nodes[n["parent_pos"]]["tag"]) for n in nodes[1:]]

    assert shape("<ul><li>a<ul><li>b</ul><li>c</ul>d") == [
        ("ul", "#document"), ("li", "ul"), ("a", "li"), ("ul", "li"), ("li", "ul"), ("b", "li"), ("li", "ul"), ("c", "li"), ("d", "#document")
    ]
    assert shape("<table><tr><td><p>a</td><td>b<tr><td></p>c</table>") == [
        ("table", "#document"), ("tr", "table"), ("td", "tr"), ("p", "td"), ("a", "p"), ("td", "tr"), ("b", "td"), ("tr", "table"), ("td", "tr"), ("c", "td")
    ]
