"""Signature rules for license notices, most specific first.

Rules read normalised text: lower case, words separated by one blank ("version 2.0" is
"version 2 0").  Each license has a written pattern for its name and for its identifier; each form of
notice turns them into one rule, tried only where its keyword occurs.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: str
    pattern: str
    score: float


_V = r"(?:version |v ?)?"
_GNU = r"(?:gnu )?"

# label: (a word that every form of the name holds, pattern of the name, pattern of the short identifier)
LICENSES = {
    "mit": ("mit", r"mit license", r"mit"),
    "mit-0": ("mit", r"mit no attribution(?: license)?", r"mit 0"),
    "x11": ("x11", r"x11 license", r"x11"),
    "isc": ("isc", r"isc license", r"isc"),
    "apache-1.1": ("apache", rf"apache (?:software )?license {_V}1 1", r"apache 1 1"),
    "apache-2.0": ("apache", rf"apache (?:software )?license {_V}2(?: 0)?", r"apache(?: license)? 2(?: 0)?"),
    "bsd-0-clause": ("bsd", r"(?:zero|0) clause bsd(?: license)?", r"0bsd"),
    "bsd-2-clause": ("bsd", r"(?:simplified bsd|freebsd|(?:two|2) clause bsd|bsd (?:two|2) clause)(?: license)?", r"bsd 2 clause"),
    "bsd-3-clause": ("bsd", r"(?:new bsd|modified bsd|revised bsd|(?:three|3) clause bsd|bsd (?:three|3) clause)(?: license)?", r"bsd 3 clause"),
    "bsd-4-clause": ("bsd", r"(?:original bsd|(?:four|4) clause bsd|bsd (?:four|4) clause)(?: license)?", r"bsd 4 clause"),
    "gpl-1.0": ("general", rf"{_GNU}general public license {_V}1(?: 0)?", r"gpl ?v?1(?: 0)?"),
    "gpl-2.0": ("general", rf"{_GNU}general public license {_V}2(?: 0)?", r"gpl ?v?2(?: 0)?"),
    "gpl-3.0": ("general", rf"{_GNU}general public license {_V}3(?: 0)?", r"gpl ?v?3(?: 0)?"),
    "lgpl-2.0": ("general", rf"{_GNU}(?:library|lesser) general public license {_V}2(?: 0)?", r"lgpl ?v?2(?: 0)?"),
    "lgpl-2.1": ("general", rf"{_GNU}lesser general public license {_V}2 1", r"lgpl ?v?2 1"),
    "lgpl-3.0": ("general", rf"{_GNU}lesser general public license {_V}3(?: 0)?", r"lgpl ?v?3(?: 0)?"),
    "agpl-1.0": ("affero", rf"affero general public license {_V}1(?: 0)?", r"agpl ?v?1(?: 0)?"),
    "agpl-3.0": ("affero", rf"{_GNU}affero general public license {_V}3(?: 0)?", r"agpl ?v?3(?: 0)?"),
    "gfdl-1.1": ("documentation", rf"{_GNU}free documentation license {_V}1 1", r"gfdl 1 1"),
    "gfdl-1.2": ("documentation", rf"{_GNU}free documentation license {_V}1 2", r"gfdl 1 2"),
    "gfdl-1.3": ("documentation", rf"{_GNU}free documentation license {_V}1 3", r"gfdl 1 3"),
    "mpl-1.0": ("mozilla", rf"mozilla public license {_V}1 0", r"mpl 1 0"),
    "mpl-1.1": ("mozilla", rf"mozilla public license {_V}1 1", r"mpl 1 1"),
    "mpl-2.0": ("mozilla", rf"mozilla public license {_V}2(?: 0)?", r"mpl ?v?2(?: 0)?"),
    "epl-1.0": ("eclipse", rf"eclipse public license {_V}1(?: 0)?", r"epl ?v?1(?: 0)?"),
    "epl-2.0": ("eclipse", rf"eclipse public license {_V}2(?: 0)?", r"epl ?v?2(?: 0)?"),
    "edl-1.0": ("eclipse", rf"eclipse distribution license {_V}1(?: 0)?", r"edl 1 0"),
    "cpl-1.0": ("common", rf"common public license {_V}1(?: 0)?", r"cpl 1 0"),
    "cddl-1.0": ("common", rf"common development and distribution license {_V}1 0", r"cddl 1 0"),
    "cddl-1.1": ("common", rf"common development and distribution license {_V}1 1", r"cddl 1 1"),
    "cpal-1.0": ("common", rf"common public attribution license {_V}1(?: 0)?", r"cpal 1 0"),
    "cc0-1.0": ("cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?", r"cc0(?: 1 0)?"),
    "bsl-1.0": ("boost", rf"boost software license(?: {_V}1(?: 0)?)?", r"bsl 1 0"),
    "busl-1.1": ("business", rf"business source license(?: {_V}1 1)?", r"busl 1 1"),
    "sspl-1.0": ("server", rf"server side public license(?: {_V}1)?", r"sspl 1 0"),
    "elastic-2.0": ("elastic", rf"elastic license(?: {_V}2(?: 0)?)?", r"elastic 2 0"),
    "artistic-1.0": ("artistic", rf"artistic license {_V}1(?: 0)?", r"artistic 1 0"),
    "artistic-2.0": ("artistic", rf"artistic license {_V}2(?: 0)?", r"artistic 2 0"),
    "zlib": ("zlib", r"zlib(?: libpng)? license", r"zlib"),
    "libpng-2.0": ("png", rf"(?:libpng|png reference library) license(?: {_V}2)?", r"libpng 2 0"),
    "unlicense": ("unlicense", r"(?:the )?unlicense", r"unlicense"),
    "wtfpl": ("what", r"do what the (?:fuck|f) you want to public license", r"wtfpl"),
    "psf-2.0": ("python", rf"python software foundation license(?: {_V}2)?", r"psf 2 0"),
    "python-2.0": ("python", r"python license 2 0", r"python 2 0"),
    "php-3.01": ("php", rf"php license(?: {_V}3 01)?", r"php 3 01"),
    "ruby": ("ruby", r"ruby(?: s)? license", r"ruby"),
    "postgresql": ("postgresql", r"postgresql license", r"postgresql"),
    "openssl": ("openssl", r"openssl license", r"openssl"),
    "ofl-1.1": ("open", rf"(?:sil )?open font license(?: {_V}1 1)?", r"ofl 1 1"),
    "eupl-1.1": ("european", rf"european union public licen[cs]e {_V}1 1", r"eupl 1 1"),
    "eupl-1.2": ("european", rf"european union public licen[cs]e {_V}1 2", r"eupl 1 2"),
    "cecill-2.1": ("cecill", r"cecill(?: free software)? license(?: 2 1)?", r"cecill 2 1"),
    "ms-pl": ("microsoft", r"microsoft public license", r"ms pl"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license", r"ms rl"),
    "osl-3.0": ("open", rf"open software license {_V}3(?: 0)?", r"osl 3 0"),
    "afl-3.0": ("academic", rf"academic free license {_V}3(?: 0)?", r"afl 3 0"),
    "ecl-2.0": ("educational", rf"educational community license {_V}2(?: 0)?", r"ecl 2 0"),
    "ncsa": ("illinois", r"university of illinois(?: ncsa)?(?: open source)? license", r"ncsa"),
    "upl-1.0": ("universal", rf"universal permissive license(?: {_V}1 0)?", r"upl 1 0"),
    "vim": ("vim", r"vim license", r"vim"),
    "w3c": ("w3c", r"w3c(?: software)?(?: notice and)? license", r"w3c"),
    "odbl-1.0": ("open", rf"open (?:data commons open )?database license(?: {_V}1 0)?", r"odbl 1 0"),
    "odc-by-1.0": ("open", rf"open data commons attribution license(?: {_V}1 0)?", r"odc by 1 0"),
    "pddl-1.0": ("public", r"(?:open data commons )?public domain dedication and license", r"pddl 1 0"),
}

# Other names of these licenses, which do not hold the word above: (label, word, pattern).
OTHER_NAMES = (("mit", "expat", r"expat license"),)

# Creative Commons: the parts of a license, as in its identifier and as words, and its versions.
CREATIVE_COMMONS = {
    "by": r"attribution",
    "by-sa": r"attribution share ?alike",
    "by-nd": r"attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": r"attribution non ?commercial",
    "by-nc-sa": r"attribution non ?commercial share ?alike",
    "by-nc-nd": r"attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Notices without a stated license.
GENERAL = (
    ("public-domain", "domain", r"(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain", 0.8),
    ("all-rights-reserved", "reserved", r"all rights reserved", 0.6),
    ("proprietary", "proprietary", r"(?:proprietary and confidential|confidential and proprietary)", 0.8),
    ("proprietary", "permission", r"(?:may|must) not be (?:reproduced|copied|distributed) without (?:prior )?(?:written )?permission", 0.6),
    ("copyrighted", "copyright", r"copyright (?:c )?(?:19|20)\d\d", 0.4),
)

# How a notice grants a license, before its name or identifier.
_GRANT = r"(?:licen[cs]ed|released|distributed|available|published|provided|shared) under (?:the |an? )?(?:terms of (?:the |an? )?)?"


def _rules() -> list[Rule]:
    licenses = dict(LICENSES)
    for parts, words in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            number = version.replace(".", " ")
            name = rf"creative commons {words} (?:license )?{number}(?: international| unported| generic)?(?: license)?"
            licenses[f"cc-{parts}-{version}"] = ("creative", name, f"cc {parts.replace('-', ' ')} {number}")
    # The letters, digits and blanks before an identifier's first optional part occur in all its forms.
    fixed = {label: re.match("[a-z0-9 ]+", short)[0].strip() for label, (_, _, short) in licenses.items()}
    found: list[tuple[str, str, str, float]] = []
    for label, (keyword, name, short) in licenses.items():
        found.append((label, keyword, _GRANT + f"(?:{name})", 1.0))
        found.append((label, fixed[label], _GRANT + f"(?:{short})", 1.0))
    found.extend((label, keyword, _GRANT + f"(?:{name})", 1.0) for label, keyword, name in OTHER_NAMES)
    for label, (_, _, short) in licenses.items():
        found.append((label, "spdx", rf"spdx license identifier {short}(?: only| or later)?", 1.0))
    for label, (keyword, name, _) in licenses.items():
        found.append((label, keyword, name, 0.9))
    found.extend((label, keyword, name, 0.9) for label, keyword, name in OTHER_NAMES)
    for parts in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            short = f"cc {parts.replace('-', ' ')} {version.replace('.', ' ')}"
            found.append((f"cc-{parts}-{version}", short, short, 0.9))
    found.extend(GENERAL)
    return [
        Rule(priority, label, keyword, rf"(?<= )(?:{pattern})(?= )", score)
        for priority, (label, keyword, pattern, score) in enumerate(found)
    ]


RULES = _rules()
