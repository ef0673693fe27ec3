"""Language, quality, licenses, fingerprints and page text on small built tables."""

from __future__ import annotations

import random
import re

import numpy as np

from shelfline.llm import fingerprints, html_text, language_id, license_rules, license_scan, quality

ENGLISH = "the cat and the dog went with their friends to that house where they would thing about nothing".split()
GERMAN = "der hund und die katze gingen mit ihren freunden zu dem haus wo sie über nichts nachdenken würden".split()


def sentences(words, count, seed):
    chance = random.Random(seed)
    return [" ".join(chance.choice(words) for _ in range(12)) for _ in range(count)]


def test_code_lengths_are_those_of_a_distribution():
    counts = np.zeros(language_id.CONTEXTS, np.int64)
    counts[np.random.default_rng(0).integers(0, language_id.CONTEXTS, 3000)] = 2
    sums = np.exp2(-language_id.code_lengths(counts).reshape(-1, language_id.SYMBOLS)).sum(axis=1)
    assert np.allclose(sums, 1)


def test_languages_of_held_out_documents(spark):
    texts = [(text, "en") for text in sentences(ENGLISH, 80, 1)] + [(text, "de") for text in sentences(GERMAN, 80, 2)]
    rows = [(k, text, lang, 0.5) for k, (text, lang) in enumerate(texts)]
    rows += [(900, None, "en", 0.5), (901, "123 !?", None, 0.5), (902, "", "de", 0.5), (None, ENGLISH[0] * 20_000, None, 0.5)]
    found = language_id.document_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double")).collect()
    assert len(found) == len(rows)
    held = [row for row in found if row.held_out and row.doc_id is not None and row.doc_id < 900]
    assert len(held) > 20 and all(row.lang_pred == texts[row.doc_id][1] for row in held)
    assert {row.lang_pred for row in found if row.doc_id in (900, 901, 902)} == {"und"}


def test_quality_keeps_good_documents_and_shrinks_small_sites(spark):
    good = sentences(ENGLISH, 150, 3)
    bad = ["### " + " $$$ ".join(text.upper().split()) for text in sentences(ENGLISH, 50, 4)]
    rows = [(k, text, "big" if k % 3 else None, "en") for k, text in enumerate(good + bad)] + [(999, None, "tiny", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(k, int(k < 150), None) for k in range(0, 200, 2)], "doc_id bigint, quality int, toxic int")
    found = {row.doc_id: row for row in quality.document_quality(documents, labels).collect()}
    assert all(found[k].kept == (k < 150) for k in range(200)) and not found[999].kept
    assert 0 < found[999].prior < 1
    assert quality.keep_good(documents, labels).columns == documents.columns
    assert quality.keep_good(documents, labels.limit(0)).count() == 200
    assert quality.document_quality(documents.limit(0), labels).count() == 0


def test_license_notices(spark):
    rows = [
        (1, "Released under the MIT License. All of it.", 1),
        (2, "x Apache-License\nand the GNU General Public License, version 3; MIT  license", 2),
        (3, "the general public has no license", 3),
        (4, None, 4),
        (5, "word " * 30_000 + "apache license", 5),
        (6, "SPDX-License-Identifier: BSD-3-Clause", 6),
        (7, "Distributed\nunder the GPL v3.", 7),
        (8, "Licensed under the Expat License", 8),
        (9, "See the PNG Reference Library License.", 9),
    ]
    found = {row.doc_id: row for row in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, words int")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].labels, found[1].score) == (8, 1, 3, "mit", 1.0)
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (3, 1, 11, "apache,gpl,mit")
    assert found[2].labels == "apache,gpl,gpl-3.0,mit"
    assert (found[3].n_base, found[3].labels, found[3].score, found[3].first_word) == (0, "", 0.0, None)
    assert found[4].n_words == 0
    assert (found[5].first_word, found[5].last_word) == (30_000, 30_000)
    assert found[6].labels == "bsd-3-clause"
    assert (found[7].labels, found[7].score) == ("gpl-3.0", 1.0)
    assert (found[8].labels, found[8].score, found[9].labels) == ("mit", 1.0, "libpng-2.0")


def forms(pattern):
    """Every text that a rule's pattern matches, with one character for each class."""
    def texts(parts):
        found = [""]
        for kind, value in parts:
            match str(kind):
                case "LITERAL":
                    options = [chr(value)]
                case "IN":
                    options = [chr(value[0][1]) if str(value[0][0]) == "LITERAL" else "0"]
                case "BRANCH":
                    options = [text for branch in value[1] for text in texts(branch)]
                case "SUBPATTERN":
                    options = texts(value[3])
                case "MAX_REPEAT":
                    assert value[:2] == (0, 1)
                    options = ["", *texts(value[2])]
                case "ASSERT":
                    options = [""]
            found = [before + after for before in found for after in options]
        return found

    return texts(re._parser.parse(pattern))


def test_every_form_of_a_notice_holds_its_keyword_and_passes_the_gate():
    assert set(forms("(?<= )a(?:b|c d)?(?= )")) == {"a", "ab", "ac d"}
    assert not any(" " in word for word in license_scan.GATE)
    for rule in license_rules.RULES:
        for text in forms(rule.pattern):
            assert rule.keyword in text and any(word in text for word in license_scan.GATE), (rule, text)


def test_fingerprints_ignore_order_and_take_insertions():
    def of(text):
        digests, sketches = fingerprints.fingerprints([text.encode()])
        return fingerprints.encode(digests[0], sketches[0])

    a, b, c = "first paragraph here", "a second, longer paragraph", "third"
    assert of(f"{a}\n{b}\n{c}") == of(f"{c}\n{a}\n{b}") != of(f"{a}\n{b}")
    assert fingerprints.combine(of(f"{a}\n{b}"), of(c)) == of(f"{a}\n{b}\n{c}")
    assert fingerprints.combine(of(f"{a}\n{b}\n{c}"), of(b), -1) == of(f"{a}\n{c}")


def test_fingerprints_follow_the_edit(spark):
    rows = [(k, text) for k, text in enumerate(sentences(ENGLISH, 20, 5) + sentences(GERMAN, 20, 6))] + [(50, None), (51, "é" * 9)]
    found = sorted(fingerprints.fingerprint_documents(spark.createDataFrame(rows[::-1], "doc_id bigint, text string")).collect())
    texts = [text or "" for _, text in rows]
    for row, text, after in zip(found, texts, texts[1:] + texts[:1], strict=True):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert row.n_chars == len(text) and row.edited_sha256 == fingerprints.hashlib.sha256(edited.encode()).hexdigest()
    assert np.mean([row.near_edited - row.near_next for row in found]) > 0.2
    assert fingerprints.fingerprint_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><main><header><h1>A &amp; B</h1></header><p>Short.<p>A <b>longer
    paragraph</b> of text, 5 < 6.<div class="ad">Buy now</div><table><tr><td>one<td>two</table></main>
    <section id="comments"><article><p>Thank you for writing such a nice and long text for us.</p></article></section>
    <footer>&copy; me</footer></body></html>"""
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "<p", "x"), (4, "u", "<div class=menu>only a menu</div>" * 500, "x")]
    found = {row.page_id: row for row in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()}
    assert found[1].text == "A & B\nShort.\nA longer paragraph of text, 5 < 6.\none\ntwo"
    assert [(found[k].text, found[k].n_chars) for k in (2, 3, 4)] == [("", 0)] * 3


def test_class_words_do_not_hide_an_article():
    text = "<p>A first paragraph of the text, long enough to count.</p><p>And a second one, which is part of it too.</p>"
    plain = html_text.main_text(f"<article>{text}</article>")
    assert plain.count("\n") == 1
    for opening in (
        '<article class="post category-legal">', '<article class="legal notice">', '<main id="search">', '<div class="has-sidebar">',
        '<div class="content-sidebar-wrap">', '<div class="post tag-ads no-comments">', '<div class="post-legal">',
    ):
        assert html_text.main_text(f"<nav><a href=/>Home</a></nav>{opening}{text}") == plain
    for name in ("site-footer", "comment-list", "cookie_notice", "main-nav", "post-comments", "side-bar", "ad-slot"):
        assert html_text.main_text(f'<article>{text}</article><div class="x {name}"><p>Something else</p></div>') == plain
    assert html_text.main_text(f'<article>{text}</article><article class="comment"><p>Thank you for it</p></article>') == plain


def test_minimum_cut_is_the_cheapest_labelling():
    chance = np.random.default_rng(2)
    for _ in range(40):
        scores = chance.normal(size=7)
        edges = [(a, b, float(chance.random())) for a in range(7) for b in range(a) if chance.random() < 0.5]

        def cost(labels, scores=scores, edges=edges):
            own = sum(max(-s, 0) if kept else max(s, 0) for s, kept in zip(scores, labels, strict=True))
            return own + sum(weight for a, b, weight in edges if labels[a] != labels[b])

        least = min(cost([bool(bits >> k & 1) for k in range(7)]) for bits in range(128))
        assert abs(cost(html_text.minimum_cut(scores, edges)) - least) < 1e-6
