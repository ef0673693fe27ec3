"""Find license notices with ordered signature rules, in DataFrame expressions only.

A text without any word that a notice needs is counted and left alone.  In the others each rule whose
keyword occurs is matched, which gives detections with a place in the text.  Detections that lie
inside another one are dropped ("apache license" within "licensed under the apache license 2 0"); of
two in the same place the rule of higher priority stays.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.license_rules import RULES

# Phrases that are counted on their own, whatever the rules say.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Every rule and phrase needs one of these in the text's lower case.  They hold no blanks, as any
# punctuation or line break may stand for one there.
GATE = (
    "licen", "spdx", "copyright", "domain", "reserved", "proprietary", "permission", "attribution", "cc", "bsd", "under",
)
_ANY_PHRASE = rf"(?<= )(?:{'|'.join(PHRASES)})(?= )"

# For each rule, the texts between its hits and the hits (fields 0 and 1) add up to their places.
DETECTIONS = """
transform(array(words), text -> flatten(transform(
  filter(
    flatten(transform(filter(rules, own -> contains(text, own.keyword)), own -> own.rules)),
    rule -> text RLIKE rule.pattern),
  rule -> aggregate(
    arrays_zip(split(text, rule.pattern, -1), regexp_extract_all(text, rule.pattern, 0)),
    named_struct('at', 0, 'found', slice(array(named_struct(
      'first', 0, 'last', 0, 'priority', rule.priority, 'label', rule.label, 'score', rule.score)), 1, 0)),
    (seen, next) -> named_struct(
      'at', seen.at + length(next.`0`) + coalesce(length(next.`1`), 0),
      'found', CASE WHEN next.`1` IS NULL THEN seen.found ELSE concat(seen.found, array(named_struct(
        'first', seen.at + length(next.`0`),
        'last', -(seen.at + length(next.`0`) + length(next.`1`)),
        'priority', rule.priority, 'label', rule.label, 'score', rule.score))) END),
    seen -> seen.found
  )
)))[0]
"""

# In order of start, longest first, then priority: what ends within an earlier detection is dropped.
OUTERMOST = """
transform(array(detections), found -> aggregate(
  sort_array(found),
  named_struct('reach', 0, 'kept', slice(found, 1, 0)),
  (seen, next) -> named_struct(
    'reach', greatest(seen.reach, -next.last),
    'kept', CASE WHEN -next.last > seen.reach THEN concat(seen.kept, array(next)) ELSE seen.kept END),
  seen -> seen.kept
))[0]
"""


def _blanks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License notices of every row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the counted phrases), first_word and last_word (the
    smallest and largest word number at which one starts, else null), base_labels, labels (phrases
    and rules together; distinct, sorted, joined by commas, empty if none), score (the best rule's,
    0.5 if only phrases were found, 0 if nothing), detections (label, first, last as character
    places in the normalised text).  A null text is empty.  Other columns are ignored.
    """
    by_keyword = defaultdict(list)
    for rule in RULES:
        by_keyword[rule.keyword].append(rule._asdict())
    rules = F.from_json(
        F.lit(json.dumps([{"keyword": keyword, "rules": own} for keyword, own in by_keyword.items()])),
        "array<struct<keyword: string, "
        "rules: array<struct<priority: int, label: string, pattern: string, score: double>>>>",
    )
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, BREAK, " ")), F.lit(" "))
    counted = documents.select(
        "doc_id",
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"),
        F.when(reduce(or_, (F.lower(text).contains(word) for word in GATE)), plain).otherwise("").alias("words"),
    )
    found = counted.withColumn("rules", rules).withColumn(
        "detections", F.when(F.col("words") != "", F.expr(DETECTIONS))
    )
    kept = found.withColumn("detections", F.expr(OUTERMOST))
    base = F.array_compact(
        F.array(*(F.when(F.col("words").contains(f" {phrase} "), label) for phrase, label in PHRASES.items()))
    )
    n_base = F.regexp_count("words", F.lit(_ANY_PHRASE)).cast("bigint")
    before_last = F.regexp_extract("words", rf"(?s)^(.* )(?:{'|'.join(PHRASES)}) ", 1)
    labels = F.coalesce(F.transform("detections", lambda found: found["label"]), F.array().cast("array<string>"))
    return kept.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.when(n_base > 0, _blanks(F.split("words", _ANY_PHRASE, 2)[0]) - 1).cast("bigint").alias("first_word"),
        F.when(n_base > 0, _blanks(before_last) - 1).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, labels)), ",").alias("labels"),
        F.greatest(
            F.when(n_base > 0, 0.5).otherwise(0.0),
            F.coalesce(F.array_max(F.transform("detections", lambda found: found["score"])), F.lit(0.0)),
        ).alias("score"),
        F.transform(
            "detections",
            lambda found: F.struct(found["label"].alias("label"), found["first"].alias("first"), (-found["last"]).alias("last")),
        ).alias("detections"),
    )
