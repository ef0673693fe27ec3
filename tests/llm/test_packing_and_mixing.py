"""Sequences hold every token once; sources meet their targets."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from shelfline.llm import mixing, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_vocabulary_file():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["", " It's  12 o'clock\n\n\tÄrger? 漢字 🙂", "<|endoftext|> a", "ab" * 3000, "\x00\u0085  x"]
    texts += ["one  <|endoftext|>  two<|endoftext|><|endoftext|>", "<|endoftext|", "a <|endoftext|>\n"]
    for text in texts:
        assert packing.byte_level_encoder(TOKENIZER).encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_run_of_blanks_of_any_length_has_ids():
    text = "a" + " " * 1_500_000 + "\n b"
    ids = packing.token_ids(text, TOKENIZER)
    assert packing.byte_level_encoder(TOKENIZER).decode(ids) == text


def test_added_tokens_in_a_text_are_single_ids(spark):
    found = packing.token_pieces(spark.createDataFrame([(1, "<|endoftext|>")], "doc_id bigint, text string"), TOKENIZER).first()
    assert (found.length, found.ids_crc32) == (2, zlib.crc32(np.array([50256, 2], "<u4").tobytes()))


def test_pieces_round_trip_and_fill_sequences_without_gaps(spark):
    chance = random.Random(1)
    texts = {k: " ".join(str(chance.random()) for _ in range(chance.randrange(60))) for k in range(120)} | {500: None, 501: "", 502: "word " * 5000}
    rows = [(k, text, 7) for k, text in texts.items()]
    found = packing.pack_documents(spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, length int"), TOKENIZER, 256).collect()
    sequences, documents = defaultdict(list), defaultdict(set)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].add((row.piece, row.start, row.length, row.ids_crc32))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(row.length for row in found) / 256 + 1
    encoder = packing.byte_level_encoder(TOKENIZER)
    for k, text in texts.items():
        ids = np.array([*encoder.encode_ordinary(text or ""), 2], "<u4")
        pieces = sorted(documents[k])
        assert sum(length for _, _, length, _ in pieces) == len(ids) and all(length == 256 for _, _, length, _ in pieces[1:])
        assert all(zlib.crc32(ids[start : start + length].tobytes()) == crc for _, start, length, crc in pieces)
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER).count() == 0


def test_runs_place_every_document_once():
    counts = {700: 5, 400: 3, 300: 9, 24: 2000, 1024: 2, 1: 7}
    room, placed = defaultdict(int), defaultdict(int)
    for size, rank, each, sequence, offset in sorted(packing.best_fit_runs(counts, 1024)):
        assert rank == placed[size]
        following = [run for run in packing.best_fit_runs(counts, 1024) if run[0] == size and run[1] > rank]
        number = min((run[1] for run in following), default=counts[size]) - rank
        placed[size] += number
        for k in range(number):
            room[sequence + k // each] += size
    assert placed == counts and max(room.values()) <= 1024


def filled(sizes, share, weights, most):
    """Targets by adding words in small steps, to compare the direct solution with."""
    order = sorted(sizes, key=lambda name: (name is None, name))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(most * sizes[name], level * weight[name]) for name in order)
        low, high = (level, high) if total < share * sum(sizes.values()) else (low, level)
    return {name: min(most * sizes[name], high * weight[name]) for name in order}


def test_sources_meet_their_targets(spark):
    chance = random.Random(9)
    names = ["b", "a", "Z", "é", None]
    rows = [(k if k % 50 else None, chance.choices(names, (9, 1, 3, 3, 2))[0], "w " * chance.randrange(40), 1) for k in range(900)]
    rows += [(k, "a", text, 1) for k, text in ((1000, None), (1001, "  "), (1002, "w " * 3000))] + [(2000, "empty", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    found = mixing.mix_sources(documents).collect()
    assert sorted(found, key=str) == sorted(mixing.mix_sources(documents.repartition(5)).collect(), key=str)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in found:
        assert row.taken <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    expected = filled(sizes, 1.5, (3, 1, 2), 2)
    assert len(found) == len(rows)
    assert all(abs(targets[name] - expected[name]) < 1e-3 and abs(taken[name] - expected[name]) <= 1 for name in sizes)


def test_rows_are_repeated_whole(spark):
    rows = [(k, "a" if k < 30 else "b", f"text {k} of some words", k) for k in range(60)]
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, text string, key int")
    repeated = mixing.repeat_to_targets(documents)
    assert repeated.columns == documents.columns
    assert abs(repeated.count() - 90) <= 2 and {row.text for row in repeated.collect()} <= {row[2] for row in rows}
    assert mixing.repeat_to_targets(documents.limit(0)).count() == 0
