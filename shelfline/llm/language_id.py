"""Language identification by prediction by partial matching (PPM) over bytes.

Each language gets a context tree of orders two, one and zero.  Its frozen statistics give every
symbol an exact code length: a symbol unseen in a context costs that context's escape and is coded
by the next shorter one, with the symbols already ruled out excluded.  A text belongs to the
language that codes it in the fewest bits.

Bytes are folded to 128 symbols: letters a-z without case, one symbol for all other ASCII, the
continuation bytes of UTF-8, and groups of its leading bytes.  A tree is then an array of 128^3
code lengths, so what is broadcast depends on the number of languages, never on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text_arrays import text_slices, utf8_column

SYMBOLS = 128
CONTEXTS = SYMBOLS**3
UNKNOWN = "und"
# Count arrays of this many languages are held at once while counting; more are written out early.
LANGUAGES_HELD = 16


def _symbol_table() -> np.ndarray:
    table = np.zeros(256, np.int32)
    for letter in range(26):
        table[65 + letter] = table[97 + letter] = 1 + letter
    table[0x80:0xC0] = 27 + np.arange(64)
    table[0xC0:0xE0] = 91 + np.arange(32)
    table[0xE0:0xF0] = 123 + np.arange(16) // 4
    table[0xF0:] = 127
    return table


SYMBOL_OF = _symbol_table()


def context_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte the index of (two symbols before it, itself); texts begin after two blanks."""
    symbols = SYMBOL_OF[data]
    one = np.zeros_like(symbols)
    one[1:] = symbols[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    one[heads] = 0
    two = np.zeros_like(symbols)
    two[1:] = one[:-1]
    two[heads] = 0
    return (two * SYMBOLS + one) * SYMBOLS + symbols


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            keys = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(keys), pa.string()), "key": keys, "n": counts[keys]}
            )
        held.clear()

    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            if lang not in held and len(held) >= LANGUAGES_HELD:
                yield from flush()
            counts = held.setdefault(lang, np.zeros(CONTEXTS, np.int64))
            own = batch.column("text").filter(pa.compute.equal(langs, lang))
            for _, _, data, offsets in text_slices(*utf8_column(own), 1 << 23):
                counts += np.bincount(context_keys(data, offsets), minlength=CONTEXTS)
    yield from flush()


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol in each order-two context, from that language's counts."""
    lower = np.full((1, SYMBOLS), 1.0 / SYMBOLS)
    for shape in ((1, SYMBOLS), (SYMBOLS, SYMBOLS), (SYMBOLS**2, SYMBOLS)):
        seen = counts.reshape(-1, *shape).sum(axis=0).astype(np.float64)
        lower = np.tile(lower, (shape[0] // len(lower), 1))
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        left = np.where(seen > 0, 0.0, lower)
        rest = left.sum(axis=1, keepdims=True)
        escapes = np.where(rest > 0, kinds, 0)
        scale = np.divide(escapes, (total + escapes) * rest, out=np.ones_like(rest), where=(rest > 0) & (total > 0))
        lower = np.where(seen > 0, seen / np.maximum(total + escapes, 1), left * scale)
    return -np.log2(lower).reshape(-1)


def train(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Context trees of every language in ``documents`` (text, lang), from all of their text.

    Counts are summed inside each task first; at most 128^3 of them per language reach the driver.
    Returns the languages in order and their code lengths, one column per language.
    """
    rows = documents.select("text", F.col("lang").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, key bigint, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()
    names, table = counts.column("lang").combine_chunks(), counts.select(["key", "n"])
    langs = sorted(names.unique().to_pylist())
    lengths = np.zeros((CONTEXTS, len(langs)), np.float32)
    for at, lang in enumerate(langs):
        own = table.filter(pa.compute.equal(names, lang))
        full = np.zeros(CONTEXTS, np.int64)
        full[own.column("key").to_numpy()] = own.column("n").to_numpy()
        lengths[:, at] = code_lengths(full)
    lengths[0] = 0  # runs without letters tell no language
    return langs, lengths


def _has_letter(data: np.ndarray) -> bool:
    folded = data | 32
    if ((folded >= 97) & (folded <= 122) & (data < 128)).any():
        return True
    return bool((data >= 128).any()) and any(map(str.isalpha, data.tobytes().decode("utf-8", "replace")))


def identify(documents: DataFrame, languages: list[str], lengths: np.ndarray) -> DataFrame:
    """``documents`` (any columns but lang_pred, score; a text) with their language and its probability.

    A null text, or one without a letter, is ``und`` with score 0; so is every text if no language
    was learned.  Ties go to the first language in order.  Input columns named ``lang_pred`` or
    ``score`` are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(lengths)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            for low, high, data, offsets in text_slices(*utf8_column(batch.column("text")), 1 << 20):
                total = np.zeros((high - low, len(languages)))
                full = np.flatnonzero(offsets[1:] > offsets[:-1])
                if len(full) and languages:
                    per_byte = bits[context_keys(data, offsets)]
                    total[full] = np.add.reduceat(per_byte, offsets[:-1][full], axis=0, dtype=np.float64)
                for row in range(high - low):
                    if languages and _has_letter(data[offsets[row] : offsets[row + 1]]):
                        best = int(total[row].argmin())
                        names.append(languages[best])
                        scores.append(float(1 / np.exp2(np.maximum(total[row, best] - total[row], -1000)).sum()))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
            rest = [batch.column(name) for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*(name for name in batch.schema.names if name != "text"), "lang_pred", "score"],
            )

    schema = kept.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """Train on three quarters of the labelled documents and identify the language of every document."""
    rows = documents.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    languages, lengths = train(rows.where("NOT held_out"))
    return identify(rows.select("doc_id", "held_out", "text"), languages, lengths)
