"""Near duplicates of documents, lines and vectors against brute force on small built tables."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from shelfline.llm import line_dedup, near_vectors, ngram_join
from shelfline.llm.components import connected_components
from shelfline.llm.groups import spanning_links

DOCS = "doc_id bigint, text string, key string, id int"


def components(nodes, linked):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {node: find(node) for node in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def alike(a, b, percent=80):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def built_texts():
    """Texts made up for the test: copies with more and more words changed, odd and empty ones."""
    chance = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n ", "one", "ONE", "one two three", "x" * 50_000]
    for size in (6, 12, 40, 300):
        base = [chance.choice(words) for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 4, 8, 20):
            copy = list(base)
            for _ in range(changes):
                copy[chance.randrange(size)] = chance.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_documents_link_as_in_brute_force(spark):
    texts = dict(enumerate(built_texts()))
    rows = [(k, text, "k", 1) for k, text in texts.items()]
    found = ngram_join.near_duplicate_documents(spark.createDataFrame(rows + rows[9:11], DOCS)).collect()
    sets = {k: shingles(text) for k, text in texts.items()}
    expected = components(list(texts), lambda a, b: alike(sets[a], sets[b]))
    assert len(found) == len(rows) + 2
    assert {row.doc_id: row.component_id for row in found} == expected
    assert {row.doc_id: row.n_shingles for row in found} == {k: len(own) for k, own in sets.items()}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "k", 1), (2, "a b c d e f", "k", 2), (2, "a b c d e f", "k", 2), (None, "other words", "k", 3), (5, None, "k", 4)]
    kept = ngram_join.one_per_component(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "key", "id"]
    assert sorted((row.doc_id or 0) for row in kept.collect()) == [0, 2, 5]


def test_unlike_documents_stay_whatever_their_ids(spark):
    rows = [(None, "a b c d e f", "k", 1), (None, "other words", "k", 2), (7, "one text", "k", 3), (7, "another text", "k", 4)]
    rows += [(9, "a b c d e f", "k", 5), (None, "Another  text", "k", 6)]
    kept = ngram_join.one_per_component(spark.createDataFrame(rows, DOCS))
    assert sorted(row.id for row in kept.collect()) == [2, 3, 4, 5]


@pytest.mark.parametrize("common", [0.0, 0.5, 1.0])
def test_similar_sets_share_a_signature(common):
    chance = np.random.default_rng(3)
    for size in (4, 5, 9, 31, 64, 200, 700):
        base = np.unique(chance.integers(0, 2**63, size, dtype=np.uint64))
        frequent = ngram_join.ItemSet(chance.permutation(base)[: int(common * len(base))])
        dropped = len(base) // 9
        one = np.unique(np.concatenate([base[dropped:], chance.integers(0, 2**63, dropped, dtype=np.uint64)]))
        if alike(set(base.tolist()), set(one.tolist())):
            assert np.intersect1d(ngram_join.signatures(base, frequent), ngram_join.signatures(one, frequent)).size


def test_bucket_counts_rule_out_no_similar_pair():
    chance = np.random.default_rng(8)
    sets = [np.zeros(0, np.uint64)]
    for size in (1, 3, 7, 8, 9, 60, 64, 70, 500, 520, 5000):
        base = chance.integers(0, 2**64, size, np.uint64)
        for changed in (0, size // 12, size // 3, size):
            sets.append(np.unique(np.concatenate([base[changed:], chance.integers(0, 2**64, changed, np.uint64)])))
    crowded = np.arange(1000, dtype=np.uint64)  # all in one bucket
    sets += [crowded, crowded[50:]]
    sizes = np.array([len(one) for one in sets])
    possible = ngram_join.possible_links([ngram_join.bucket_counts(one) for one in sets], sizes, 80)
    linked = np.array([[len(a) > 0 and alike(set(a.tolist()), set(b.tolist())) for b in sets] for a in sets])
    assert not (linked & ~possible).any()
    large = (sizes >= 60) & (sizes < 5000 + 1) & (np.arange(len(sets)) < len(sets) - 2)
    assert possible[large][:, large].sum() < 1.5 * linked[large][:, large].sum()


def test_lines(spark):
    long = "This sentence is long enough to be compared with every other one in the table"
    rows = [
        (1, f"{long}.\nshort\n{long} again, but it goes on to say something else at much greater length than before.", "k", 1),
        (2, f"short\n  {long.upper()}.  \nA line that only this document has, which is why it has to stay here", "k", 2),
        (3, f"{long}!\n{long}.", "k", 3),
        (4, None, "k", 4),
        (5, "", "k", 5),
        (None, "x\n\ny", "k", 6),
    ]
    found = {row.id: row for row in line_dedup.deduplicate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].text == rows[0][1] and found[1].lines_dropped == 0
    assert found[2].text == "A line that only this document has, which is why it has to stay here"
    assert (found[3].text, found[3].lines_dropped) == ("", 2)
    assert [found[k].text for k in (4, 5, 6)] == [None, "", "x\n\ny"]


def test_short_lines_repeat_too(spark):
    rows = [
        (1, "Contents\nab\n\nA heading of some words", "k", 1),
        (2, "ab\nabc\n\n contents", "k", 2),
        (3, "A heading of some words.\nAnother heading\nab\nab", "k", 3),
        (4, "Contents\nab\n\nA heading of some words", "k", 4),
    ]
    documents = spark.createDataFrame(rows, DOCS)
    found = {row.id: row for row in line_dedup.deduplicate_lines(documents).collect()}
    assert [found[k].text for k in (1, 2, 3, 4)] == [rows[0][1], "abc\n", "Another heading", ""]
    assert [found[k].lines_dropped for k in (1, 2, 3, 4)] == [0, 2, 3, 3]
    assert {row.id for row in corpus_pipeline.lines(spark, documents, "").collect()} == {1, 2, 3}


def test_vectors_link_as_in_brute_force(spark):
    chance = np.random.default_rng(1)
    base = chance.standard_normal((60, 16))
    near = base[:20] + 0.35 * chance.standard_normal((20, 16))
    rows = [(k, [float(x) for x in vector]) for k, vector in enumerate(np.vstack([base, near, base[:3]]))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, [1.0]), (905, [float("inf")] * 16)]
    found = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    units = np.array([vector for _, vector in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    expected = components(range(len(rows)), lambda a, b: linked[a, b])
    links = sum(found[k].n_links for k in expected)
    assert links <= linked.sum() - len(rows) and links >= 0.9 * (linked.sum() - len(rows))
    assert all(found[k].component_id in (k, root) or expected[found[k].component_id] == root for k, root in expected.items())
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k, _ in odd)


def test_tables_find_pairs_of_long_uneven_vectors():
    chance = np.random.default_rng(4)
    scale = np.arange(1, 385) ** -0.5
    base = chance.standard_normal((3000, 384)) * scale
    vectors = np.vstack([base, base + 0.47 * chance.standard_normal(base.shape) * scale])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    buckets = near_vectors.HammingTables(vectors[::3], 200_000, 0.9).buckets(vectors)
    one, other = np.nonzero(np.triu(vectors[:500] @ vectors.T >= 0.9, 1))
    assert len(one) > 200 and (buckets[one] == buckets[other]).any(axis=1).mean() >= near_vectors.RECALL


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(edges, "node bigint, near bigint")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 140)}


def test_spanning_links_join_each_component():
    linked = np.zeros((5, 5), bool)
    for a, b in ((0, 3), (3, 4), (1, 2)):
        linked[a, b] = linked[b, a] = True
    assert spanning_links(linked).tolist() == [0, 1, 1, 0, 3]


@pytest.mark.parametrize("job", [ngram_join.near_duplicate_documents, line_dedup.deduplicate_lines])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], DOCS)).count() == 0
    assert near_vectors.near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
