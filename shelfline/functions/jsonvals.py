"""Reading loosely typed JSON values with VARIANT, keeping "absent" apart from "null".

``try_variant_get(v, path, 'variant')`` is SQL NULL when a key is absent, while a JSON null is a
variant for which ``is_variant_null`` is true.  The helpers below turn such values into the
strings and numbers the catalog needs, following Python's conversions (``str``, ``float``,
``int``) for the shapes that occur in captured data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.once import once
from shelfline.functions.text import number_text_to_double, strip_ws, truncate_to_long

_END = "end of text"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_INTEGRAL_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def parse_json(text: Column) -> Column:
    """The text's one JSON value as a VARIANT; null if it isn't valid JSON or anything follows the value.

    The parser itself stops after the first value.  Here the text is the first item of a list, so
    whatever follows it makes the list invalid or moves the mark that must come second.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return once(
        items, lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant"))
    )


def field(v: Column, key: str) -> Column:
    """The value under a top-level key as VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def fields(v: Column, keys: list[str]) -> Column:
    """A struct of the values under these top-level keys, as :func:`field` gives them, read in one pass."""
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'{k}: variant' for k in keys)}>")


def vtype(x: Column) -> Column:
    return F.schema_of_variant(x)


def is_absent(x: Column) -> Column:
    return x.isNull()


def is_json_null(x: Column) -> Column:
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def is_present(x: Column) -> Column:
    """Present and not JSON null."""
    return x.isNotNull() & ~F.is_variant_null(x)


def is_string(x: Column) -> Column:
    return F.coalesce(vtype(x) == "STRING", F.lit(False))


def is_number(x: Column) -> Column:
    return F.coalesce(vtype(x).rlike(_NUMERIC_TYPES), F.lit(False))


def is_boolean(x: Column) -> Column:
    return F.coalesce(vtype(x) == "BOOLEAN", F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(vtype(x).startswith("ARRAY"), F.lit(False))


def as_string(x: Column) -> Column:
    """A string value as is; a number, boolean or container as its JSON text."""
    return F.try_variant_get(x, "$", "string")


def as_array(x: Column) -> Column:
    """The elements of a JSON array as VARIANTs; null for anything else."""
    return F.try_variant_get(x, "$", "array<variant>")


def is_falsy(x: Column) -> Column:
    """Python falsiness of a JSON value: absent, null, '', 0, false, [] or {}."""
    t = vtype(x)
    return (
        F.when(x.isNull() | F.is_variant_null(x), F.lit(True))
        .when(t == "STRING", as_string(x) == "")
        .when(t.rlike(_NUMERIC_TYPES), F.try_variant_get(x, "$", "double") == 0)
        .when(t == "BOOLEAN", ~F.try_variant_get(x, "$", "boolean"))
        .when(t.startswith("ARRAY"), F.size(as_array(x)) == 0)
        .when(t.startswith("OBJECT"), t == "OBJECT<>")
        .otherwise(F.lit(False))
    )


def to_double(x: Column) -> Column:
    """Python float(value): numbers, booleans and numeric text (ASCII, finite); else null."""
    t = vtype(x)
    return (
        F.when(t.rlike(_NUMERIC_TYPES), F.try_variant_get(x, "$", "double"))
        .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean").cast("double"))
        .when(t == "STRING", number_text_to_double(as_string(x)))
    )


def to_price(x: Column) -> Column:
    """Price of a JSON value: a comma in text becomes a dot; absent, null or unreadable is 0.0."""
    t = vtype(x)
    d = (
        F.when(t == "STRING", number_text_to_double(F.translate(as_string(x), ",", ".")))
        .otherwise(to_double(x))
    )
    return F.coalesce(F.when(F.abs(d) < F.lit(float("inf")), d), F.lit(0.0))


def to_quantity(x: Column) -> Column:
    """int(float(value)) truncated toward zero; absent, null, unreadable or overflowing is 0."""
    t = vtype(x)
    exact = F.when(t.rlike(_INTEGRAL_TYPES), F.try_variant_get(x, "$", "bigint"))
    return F.coalesce(exact, truncate_to_long(to_double(x)), F.lit(0).cast("bigint"))


def to_quantity_strict_text(x: Column) -> Column:
    """int(value) after refusing text that is not all digits: the flat-record stock rule."""
    t = vtype(x)
    s = as_string(x)
    return F.coalesce(
        F.when(t == "STRING", F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint")))
        .when(t.rlike(_INTEGRAL_TYPES), F.try_variant_get(x, "$", "bigint"))
        .when(t.rlike(_NUMERIC_TYPES), truncate_to_long(F.try_variant_get(x, "$", "double")))
        .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean").cast("bigint")),
        F.lit(0).cast("bigint"),
    )


def text_or_default(x: Column, raw_text: Column, default: str | None) -> Column:
    """Absent gives the default, JSON null stays null, anything else its text trimmed."""
    text = F.when(is_boolean(x), F.initcap(raw_text)).otherwise(raw_text)
    return (
        F.when(x.isNull(), F.lit(default).cast("string"))
        .when(F.is_variant_null(x), F.lit(None).cast("string"))
        .otherwise(strip_ws(text))
    )
