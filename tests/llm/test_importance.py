"""Drawing by likeness to a target, against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from shelfline.llm import importance


def plain_draw(documents, target, percent=10, least_words=20, seed=2024, buckets=10_000):
    def hashed(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(word.encode()) % buckets for word in words]

    bags = [(doc_id, hashed(text)) for doc_id, text in documents]
    own, wanted = Counter(b for _, bag in bags for b in bag), Counter(b for text in target for b in hashed(text))
    all_own, all_wanted = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((own[b] + 1) * all_wanted))) for b in own}
    rows = []
    for doc_id, bag in bags:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bag)
        rows.append([doc_id, len(bag), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    order = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0], r[2], r[1]))
    ranks = {id(r): place for place, r in enumerate(order[: len(order) * percent // 100], 1)}
    return sorted((*r, ranks.get(id(r))) for r in rows if r[0] is not None), [(*r, ranks.get(id(r))) for r in rows if r[0] is None]


def rows_of(found):
    rows = [(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()]
    return sorted(r for r in rows if r[0] is not None), [r for r in rows if r[0] is None]


def test_draw_equals_a_plain_computation(spark):
    chance = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "straße", "İ", "漢字", "x1", "2024", "l'eau", "tail\x00end"]
    documents = [(k, " ".join(chance.choices(words, k=chance.randrange(45)))) for k in range(300)]
    documents += [(900, None), (901, ""), (902, " ,;\n"), (903, "gamma " * 30_000), (None, "alpha beta " * 12)]
    documents += documents[:20]
    target = ["Gamma gamma x1", None, "", "beta"]
    frame = spark.createDataFrame([(*row, "clash") for row in documents], "doc_id bigint, text string, rank string")
    wanted = spark.createDataFrame([(text, 1) for text in target], "text string, weight int")
    assert rows_of(importance.draw_like_target(frame, wanted)) == plain_draw(documents, target)


def test_longer_runs_are_joined_by_one_blank(spark):
    rows = importance.hashed_runs(spark.createDataFrame([("One,  two\nthree",)], "text string"), longest=3).first()
    runs = ["one", "two", "three", "one two", "two three", "one two three"]
    assert (rows.n_words, rows.buckets) == (3, [zlib.crc32(run.encode()) % 10_000 for run in runs])


def test_empty_tables_give_an_empty_draw(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    texts = spark.createDataFrame([("some text",)], "text string")
    assert importance.draw_like_target(documents, texts).count() == 0
    alone = importance.draw_like_target(texts.selectExpr("1L as doc_id", "text"), texts.limit(0)).collect()
    assert [(r.n_features, r["rank"]) for r in alone] == [(2, None)]
