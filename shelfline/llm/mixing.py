"""Mix sources to target weights by pivotal dependent rounding, in DataFrame expressions only.

A source's target asks for the same number of copies of each of its documents, usually a fraction
such as 1.4.  The whole part is taken as it is.  The fractional parts are rounded together: two
documents are paired and words are moved at random from one to the other until one of them is taken
whole or not at all; the other one goes on to the next pair.  Each move keeps the pair's words, and
each document's expected words, unchanged, so a source meets its target up to its one last document.

Pairs are formed inside groups of about GROUP documents; what a group leaves over goes up a tree of
such groups.  A source with a third of all documents is therefore spread over as many tasks as it
has groups, and no task holds more than one group at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import keyed, staged

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64

# One pairing: words move between the waiting document and the next one until one of them is settled.
PAIRING = """
aggregate(
  slice(members, 2, greatest(size(members) - 1, 0)),
  named_struct('waiting', members[0], 'settled', slice(members, 1, 0)),
  (state, next) -> transform(
    array(named_struct(
      'gain', least(state.waiting.size - state.waiting.words, next.words),
      'loss', least(state.waiting.words, next.size - next.words)
    )),
    move -> transform(
      array(CASE
        WHEN next.luck * (move.gain + move.loss) < move.loss THEN
          CASE WHEN state.waiting.size - state.waiting.words <= next.words
            THEN named_struct('done', true, 'first', double(state.waiting.size), 'second', next.words - move.gain)
            ELSE named_struct('done', false, 'first', state.waiting.words + move.gain, 'second', 0D) END
        WHEN state.waiting.words <= next.size - next.words
          THEN named_struct('done', true, 'first', 0D, 'second', next.words + move.loss)
        ELSE named_struct('done', false, 'first', state.waiting.words - move.loss, 'second', double(next.size)) END),
      moved -> transform(
        array(named_struct(
          'first', named_struct('luck', state.waiting.luck, 'doc_id', state.waiting.doc_id,
            'size', state.waiting.size, 'words', moved.first),
          'second', named_struct('luck', next.luck, 'doc_id', next.doc_id, 'size', next.size, 'words', moved.second)
        )),
        pair -> named_struct(
          'waiting', CASE WHEN moved.done THEN pair.second ELSE pair.first END,
          'settled', concat(state.settled, array(CASE WHEN moved.done THEN pair.first ELSE pair.second END))
        )
      )[0]
    )[0]
  )[0]
)
"""


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, n_docs, target) from (source, size) rows.

    Sources in code point order, null last, weigh ``weights`` in turn and divide ``share`` times all
    words by weight.  A target stops at ``most`` times its source's words; the excess goes to the
    others by weight.  Sources that are not full end at one common level of words per unit of weight.
    With sources in order of the level at which each is full, the level left for the rest falls as
    soon as the next source would not be filled by it, so the common level is the highest of those.
    Only these totals, a row per source, are brought together.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    cycle = F.array(*map(F.lit, map(float, weights)))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = totals.withColumn("weight", F.element_at(cycle, place % len(weights) + 1)).withColumn(
        "full_at", most * F.col("source_size") / F.col("weight")
    )
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    asked = share * F.sum("source_size").over(everyone)
    levels = full.withColumn(
        "level", (asked - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everyone)
    return levels.withColumn("common", level).select(
        "source",
        "source_size",
        "n_docs",
        F.least(most * F.col("source_size"), F.coalesce(F.col("common") * F.col("weight"), F.lit(math.inf))).alias("target"),
    )


def mix_sources(
    documents: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2), most: float = 2, seed: int = 7
) -> DataFrame:
    """How many words the mix takes of each document of ``documents`` (doc_id, source, text).

    Returns one row per input row: doc_id, size (words of the text), source_size and target (words of
    its source), taken (words taken, repeats counted), source.  ``taken`` is a multiple of ``size``
    but for one document per source, of which the mix takes the leading words that are still missing.
    No document is taken more than ``most`` (a whole number) times.  Reruns agree: chance comes from a hash of doc_id and
    ``seed``.  Documents without words or with a null text take nothing; rows with the same doc_id
    are rounded apart from each other; null sources form one source.  Other columns are ignored.
    """
    sized = staged(
        documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
        "mix-sizes",
    )
    targets = staged(source_targets(sized, share, weights, most), "mix-targets")
    by_source = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = Window.partitionBy("d.source", "doc_id", "size").orderBy("doc_id")
    rows = by_source.select(
        F.col("t.source").alias("source"), "doc_id", "size", "n_docs",
        ((ratio - F.floor(ratio)) * F.col("size")).alias("words"),
        F.row_number().over(same).alias("copy"),
    )
    luck = F.xxhash64("doc_id", "size", "copy", F.lit(seed))
    level = rows.select(
        "source",
        F.pmod(luck, F.ceil(F.col("n_docs") / GROUP)).alias("part"),
        F.struct(
            (F.shiftrightunsigned(F.xxhash64(luck, F.lit(seed)), 11) / float(2**53)).alias("luck"),
            "doc_id", "size", "words",
        ).alias("member"),
    )
    return _round(level, targets)


def _round(level: DataFrame, targets: DataFrame) -> DataFrame:
    """Settle all members; each level of the tree is written before the next one starts."""
    most_docs = targets.agg(F.max("n_docs")).first()[0] or 1
    parts, settled = math.ceil(most_docs / GROUP), []
    member = level
    while True:
        folded = staged(
            member.groupBy("source", "part").agg(F.sort_array(F.collect_list("member")).alias("members")).select("source", "part", F.expr(PAIRING).alias("state")),
            "mix-level",
        )
        settled.append(folded.select("source", F.explode("state.settled").alias("member")))
        member = folded.select("source", F.floor(F.col("part") / GROUP).alias("part"), F.col("state.waiting").alias("member"))
        if parts <= 1:
            break
        parts = math.ceil(parts / GROUP)
    out = member.select("source", "member")
    for rows in settled:
        out = out.unionByName(rows)
    ratio = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return out.alias("m").join(targets.alias("t"), F.expr("m.source <=> t.source")).select(
        "member.doc_id", "member.size", "source_size", "target",
        (ratio * F.col("member.size") + F.round("member.words")).cast("bigint").alias("taken"),
        "t.source",
    )


def repeat_to_targets(
    documents: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2), most: float = 2
) -> DataFrame:
    """``documents`` (doc_id, source, text and any other columns), each row as often as the mix takes it.

    Documents are taken whole, so the one that the mix would take in part is rounded.  Documents that
    the mix leaves out, and those without words, are gone.  Repeats of a row share its copies evenly.
    """
    rows = keyed(documents)
    taken = mix_sources(rows.select(F.col("key").alias("doc_id"), "row.source", "row.text"), share, weights, most)
    copies = taken.where("size > 0").groupBy(F.col("doc_id").alias("key")).agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
    )
    return (
        rows.join(copies.where("copies > 0"), "key")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row.*")
    )
