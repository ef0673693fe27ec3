"""Text and number rules as native Column expressions.

Everything here is a ``Column -> Column`` builder made of Spark built-ins, so it runs inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() characters: Unicode separators plus ASCII controls 0x09-0x0D, 0x1C-0x1F
# and NEL.  Java's \s misses most of them and Spark's trim() only strips the plain space.
WS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"

# Lower-cased phrases that mark a price as "on request" rather than a number.
PRICE_REQUEST_KEYWORDS = [
    "по запросу",
    "по заказу",
    "звоните",
    "уточняйте",
    "договорная",
    "нет в наличии",
    "недоступно",
]

# Characters that count as digits but that a number reader then refuses, as ranges for a regular
# expression: superscripts, subscripts, digits in circles, brackets and with full stops, and others.
_ODD_DIGITS = (
    r"\x{B2}-\x{B3}\x{B9}\x{1369}-\x{1371}\x{19DA}\x{2070}\x{2074}-\x{2079}"
    r"\x{2080}-\x{2089}\x{2460}-\x{2468}\x{2474}-\x{247C}\x{2488}-\x{2490}\x{24EA}"
    r"\x{24F5}-\x{24FD}\x{24FF}\x{2776}-\x{277E}\x{2780}-\x{2788}\x{278A}-\x{2792}"
    r"\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}"
)
# An ASCII decimal number with optional sign, point and exponent, as Python's float() reads it.
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What is left of a price after keeping only digits, dots and commas (commas become dots).
_PLAIN_NUMBER_RE = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

_MAX_LONG = 9.223372036854775e18


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends, like Python's str.strip()."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def clean_text(c: Column) -> Column:
    """Null as '', runs of Unicode white space collapsed to one space, then trimmed."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), f"{WS}+", " "))


def is_price_on_request(c: Column) -> Column:
    """True when the lower-cased text contains one of the on-request phrases."""
    low = F.lower(c)
    hit = F.lit(False)
    for kw in PRICE_REQUEST_KEYWORDS:
        hit = hit | F.contains(low, F.lit(kw))
    return F.coalesce(hit, F.lit(False))


def kept_price_chars(c: Column) -> Column:
    """Digits (superscripts included), dots and commas of a price text, commas turned into dots."""
    kept = F.regexp_replace(c, f"[^0-9{_ODD_DIGITS}\\p{{Nd}}.,]", "")
    return F.translate(kept, ",", ".")


def extract_price(c: Column) -> Column:
    """Price of a free text: 0.0 when empty, on request or unreadable.

    Stray digits and dots stay in, so '350 руб./м2' reads as 350.2 and '100-200' as 100200.0.
    """
    kept = kept_price_chars(c)
    value = F.when(kept.rlike(_PLAIN_NUMBER_RE), kept.try_cast("double"))
    return (
        F.when(c.isNull() | (c == ""), F.lit(0.0))
        .when(is_price_on_request(c), F.lit(0.0))
        .otherwise(F.coalesce(value, F.lit(0.0)))
    )


def price_status(c: Column) -> Column:
    """Why a price text gives the number it does: empty, on_request, no_digits, unreadable or ok."""
    kept = kept_price_chars(c)
    return (
        F.when(c.isNull() | (strip_ws(c) == ""), F.lit("empty"))
        .when(is_price_on_request(c), F.lit("on_request"))
        .when(~kept.rlike(f"[0-9{_ODD_DIGITS}\\p{{Nd}}]"), F.lit("no_digits"))
        .when(~kept.rlike(_PLAIN_NUMBER_RE), F.lit("unreadable"))
        .otherwise(F.lit("ok"))
    )


def extract_quantity(c: Column) -> Column:
    """All digits of a text joined into one integer; 0 when there are none or they do not read."""
    kept = F.regexp_replace(c, f"[^0-9{_ODD_DIGITS}\\p{{Nd}}]", "")
    value = F.when(kept.rlike("^[0-9]+$"), kept.try_cast("bigint"))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def number_text_to_double(c: Column) -> Column:
    """Python float() of a text: surrounding white space allowed, ASCII number only, else null."""
    t = strip_ws(c)
    d = F.when(t.rlike(NUMBER_RE), t.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def truncate_to_long(d: Column) -> Column:
    """Truncate a double toward zero into BIGINT; null when it is not finite or out of range."""
    return F.when(F.abs(d) < F.lit(_MAX_LONG), d.cast("bigint"))


def coerce_price_text(c: Column) -> Column:
    """Comma to dot, then the whole trimmed text as a number; 0.0 when that fails."""
    return F.coalesce(number_text_to_double(F.translate(c, ",", ".")), F.lit(0.0))


def capitalize_first(c: Column) -> Column:
    """First character upper-cased and all others lower-cased (not per word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
