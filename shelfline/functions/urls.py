"""URL rules as Column expressions: reference resolution, canonical keys and hosts.

URLs are split with the generic-syntax regular expression of RFC 3986 (appendix B) rather than
``parse_url``, which gives up on URLs that contain spaces.  Dot segments are removed with an
``aggregate`` over path segments, so resolution stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.once import once
from shelfline.functions.text import strip_ws

# scheme, //authority, path, ?query, #fragment; the flags tell "empty" apart from "absent".
_URI_RE = r"(?s)^(([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"
# Separator between the groups of one match; it cannot occur in a URL.
_SEP = "\u0001"
_ALL_GROUPS = _SEP.join(f"${i}" for i in range(1, 10))


def url_parts(c: Column) -> Column:
    """All nine groups of the RFC 3986 split as one array, from a single regex match.

    Index 0..8: scheme with colon, scheme, //authority, authority, path, ?query, query,
    #fragment, fragment.  Select it as its own column and pass that column to
    :func:`parts_dict`, so the match runs once per URL however often the parts are used.
    """
    return F.split(F.regexp_replace(c, _URI_RE, _ALL_GROUPS), _SEP, -1)


def parts_dict(parts: Column) -> dict[str, Column]:
    def g(i: int) -> Column:
        return F.get(parts, i)

    return {
        "has_scheme": g(0) != "",
        "scheme": g(1),
        "has_authority": g(2) != "",
        "authority": g(3),
        "path": g(4),
        "has_query": g(5) != "",
        "query": g(6),
        "has_fragment": g(7) != "",
        "fragment": g(8),
    }


def split_url(c: Column) -> dict[str, Column]:
    """The parts of a URL (computes the match inline; prefer :func:`url_parts` on hot paths)."""
    return parts_dict(url_parts(c))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4: drop '.' segments and let '..' remove the segment before it."""
    segs = F.split(path, "/", -1)
    empty = F.array().cast("array<string>")

    def step(acc: Column, seg: Column) -> Column:
        return (
            F.when(seg == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
            .when(seg == ".", acc)
            .otherwise(F.concat(acc, F.array(seg)))
        )

    kept = F.aggregate(segs, empty, step)
    last = F.element_at(segs, -1)
    kept = F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    return F.array_join(kept, "/")


def _join_url(scheme, has_auth, auth, path, has_q, query, has_f, frag) -> Column:
    return F.concat(
        scheme,
        F.lit(":"),
        F.when(has_auth, F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        path,
        F.when(has_q, F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(has_f, F.concat(F.lit("#"), frag)).otherwise(F.lit("")),
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` (white space around it removed) against the absolute page URL ``base``.

    Empty gives ``base``; null gives null; a reference with its own scheme (absolute, mailto:,
    javascript:) is kept as written.
    """
    return once(
        url_parts(base),
        lambda b: once(href, lambda h: once(url_parts(strip_ws(h)), lambda r: resolve_parts(base, h, b, r))),
    )


def resolve_parts(base: Column, href: Column, base_parts: Column, href_parts: Column) -> Column:
    """:func:`resolve_url` from precomputed :func:`url_parts` of the base and the stripped href."""
    h = strip_ws(href)
    b = parts_dict(base_parts)
    r = parts_dict(href_parts)
    merged = F.when(
        b["has_authority"] & (b["path"] == ""), F.concat(F.lit("/"), r["path"])
    ).otherwise(F.concat(F.regexp_extract(b["path"], r"^(.*/)?", 0), r["path"]))
    path = (
        F.when(r["has_authority"], remove_dot_segments(r["path"]))
        .when(r["path"] == "", b["path"])
        .when(r["path"].startswith("/"), remove_dot_segments(r["path"]))
        .otherwise(remove_dot_segments(merged))
    )
    no_path = ~r["has_authority"] & (r["path"] == "")
    has_q = F.when(no_path & ~r["has_query"], b["has_query"]).otherwise(r["has_query"])
    query = F.when(no_path & ~r["has_query"], b["query"]).otherwise(r["query"])
    resolved = _join_url(
        b["scheme"],
        r["has_authority"] | b["has_authority"],
        F.when(r["has_authority"], r["authority"]).otherwise(b["authority"]),
        path,
        has_q,
        query,
        r["has_fragment"],
        r["fragment"],
    )
    return (
        F.when(href.isNull(), F.lit(None).cast("string"))
        .when(h == "", base)
        .when(r["has_scheme"], h)
        .otherwise(resolved)
    )


def is_web(url: Column, parts: Column | None = None) -> Column:
    p = parts_dict(url_parts(url) if parts is None else parts)
    return F.coalesce(url.isNotNull() & F.lower(p["scheme"]).isin("http", "https"), F.lit(False))


def sorted_query(query: Column) -> Column:
    """Query parameters ordered by name, then value (``b=2&a=1`` becomes ``a=1&b=2``)."""
    params = F.split(query, "&", -1)
    keyed = F.transform(
        params,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.regexp_extract(p, "(?s)^[^=]*=(.*)$", 1).alias("value"),
            p.alias("raw"),
        ),
    )
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: s["raw"]), "&")


def url_key(url: Column, parts: Column | None = None) -> Column:
    """Canonical request key: no fragment, query parameters sorted; null unless http(s)."""
    if parts is None:
        return once(url, lambda u: once(url_parts(u), lambda split: url_key(u, split)))
    p = parts_dict(parts)
    key = _join_url(
        p["scheme"],
        p["has_authority"],
        p["authority"],
        p["path"],
        p["has_query"],
        sorted_query(p["query"]),
        F.lit(False),
        F.lit(""),
    )
    return F.when(is_web(url, parts), key)


def host(url: Column, parts: Column | None = None) -> Column:
    """Lower-cased host without user info or port; null when the URL has none."""
    p = parts_dict(url_parts(url) if parts is None else parts)
    h = F.lower(F.regexp_extract(p["authority"], r"^(?:.*@)?(\[[^\]]*\]|[^:]*)", 1))
    return F.when(url.isNotNull() & p["has_authority"] & (h != ""), h)


def in_domain(h: Column, domain: Column) -> Column:
    """Host equals the domain or is one of its subdomains."""
    return F.coalesce((h == domain) | h.endswith(F.concat(F.lit("."), domain)), F.lit(False))


def absolute_url(url: Column, domain: Column) -> Column:
    """Null when empty; unchanged when it starts with 'http'; else put under https://<domain>/."""
    return (
        F.when(url.isNull() | (url == ""), F.lit(None).cast("string"))
        .when(url.startswith("http"), url)
        .when(url.startswith("/"), F.concat(F.lit("https://"), domain, url))
        .otherwise(F.concat(F.lit("https://"), domain, F.lit("/"), url))
    )
