"""Row-at-a-time Python model of item validation, used only as a brute-force check in tests."""

from __future__ import annotations

import json
import math
import re

MAIN = "Основной"
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MAX_LONG = 2**63


class Invalid(Exception):
    pass


def _reject_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid()
    return dict(pairs)


def _bad_constant(_):
    raise Invalid()


def parse(text):
    try:
        return json.loads(text, object_pairs_hook=_reject_dupes, parse_constant=_bad_constant)
    except (Invalid, ValueError, TypeError):
        raise Invalid()


def py_text(value):
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def get_str(d, key, default):
    if key not in d:
        return default
    value = d[key]
    if value is None:
        return None
    return py_text(value).strip()


def to_float(value):
    if isinstance(value, bool):
        return float(value)
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        s = value.strip()
        if NUMBER.match(s):
            f = float(s)
            return f if math.isfinite(f) else None
    return None


def get_price(d, key):
    value = d.get(key)
    if isinstance(value, str):
        value = value.replace(",", ".")
    f = to_float(value) if value is not None else None
    return 0.0 if f is None else f


def get_quantity(d, key):
    value = d.get(key)
    if value is None:
        return 0
    if isinstance(value, int) and not isinstance(value, bool):
        return value if abs(value) < MAX_LONG else 0
    f = to_float(value)
    if f is None or abs(f) >= 9.223372036854775e18:
        return 0
    return int(f)


def falsy(value):
    return not value


def normalize(item):
    """Return (reason, record) for one item text."""
    try:
        d = parse(item)
    except Invalid:
        return "invalid_json", None
    if not isinstance(d, dict):
        return "not_object", None
    if falsy(d.get("product_code")):
        return "missing_product_code", None
    if falsy(d.get("name")):
        return "missing_name", None
    stocks = d.get("stocks", [])
    has_price = d.get("price") is not None
    if stocks and isinstance(stocks, list):
        for s in stocks:
            if isinstance(s, dict) and s.get("price") is not None:
                has_price = True
                break
    if not has_price:
        return "missing_price", None
    if "stocks" in d and isinstance(d["stocks"], list):
        norm = []
        for s in d["stocks"]:
            s = s if isinstance(s, dict) else {}
            norm.append((get_str(s, "stock", MAIN), get_quantity(s, "quantity"), get_price(s, "price")))
    elif "stock" in d or "city" in d:
        city = d.get("city", MAIN)
        q = d.get("stock", 0)
        if isinstance(q, str):
            q = int(q) if re.fullmatch(r"[0-9]+", q) else 0
        elif isinstance(q, bool):
            q = int(q)
        elif isinstance(q, (int, float)):
            q = int(q) if abs(q) < 9.223372036854775e18 else 0
        else:
            q = 0
        if abs(q) >= MAX_LONG:
            q = 0
        norm = [(None if city is None else py_text(city), q, get_price(d, "price"))]
    elif d.get("price") is not None:
        norm = [(MAIN, 0, get_price(d, "price"))]
    else:
        norm = []
    unit = d.get("unit")
    if not unit:
        unit_list, is_list = ["шт"], False
    elif isinstance(unit, list):
        unit_list, is_list = [None if u is None else py_text(u) for u in unit], True
    else:
        unit_list, is_list = [py_text(unit).strip()], False
    rec = {
        "category": get_str(d, "category", ""),
        "product_code": get_str(d, "product_code", ""),
        "name": get_str(d, "name", ""),
        "stocks": norm,
        "unit": unit_list,
        "unit_is_list": is_list,
        "currency": get_str(d, "currency", "RUB"),
        "weight": get_str(d, "weight", None),
        "length": get_str(d, "length", None),
        "width": get_str(d, "width", None),
        "height": get_str(d, "height", None),
        "url": get_str(d, "url", ""),
    }
    return None, rec
