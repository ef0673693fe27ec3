"""Pages that can't be read are named with a reason; broken markup alone is no reason."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline.operators.captures import page_rejects
from shelfline.sources.tables import SCHEMAS

# Bodies made up for the test.
CASES = [
    (None, "text/html", "empty_body"),
    (" \n ", "application/json", "empty_body"),
    ('{"a": 1', "application/json", "invalid_json"),
    ('{"a": 1} more', "application/json; charset=utf-8", "invalid_json"),
    ('{"a": 1, "a": 2}', "application/json", "invalid_json"),
    ("NaN", "application/json", "invalid_json"),
    ("null", "application/json", None),
    ("[1, 2]\n", "application/json", None),
    ("Back soon", "text/html", "no_html"),
    ("5 < 6 <!-- <b> -->", None, "no_html"),
    ("<![ x ]><p>text", "text/html", None),
    ("<div><p>a</b><td", "text/html", None),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(n, body, kind, 200) for n, (body, kind, _) in enumerate(CASES)]
    rows += [(0, None, "text/html", 200), (99, None, "text/html", 503)]
    table = spark.createDataFrame(rows, "capture_id bigint, body string, content_type string, status int")
    known = set(table.columns)
    for field in SCHEMAS["captures"].split(", "):
        name, kind = field.split(" ")
        if name not in known:
            table = table.withColumn(name, F.lit(None).cast(kind))
    return page_rejects(table).collect()


def test_reasons(found):
    expected = {n: reason for n, (_, _, reason) in enumerate(CASES) if reason}
    assert {r["capture_id"]: r["reason"] for r in found} == expected
    assert len(found) == len(expected)
