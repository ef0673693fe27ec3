"""Token ids equal those of the usual library, and decode to the text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from shelfline.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.Vocabulary(RANKS).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.WORDS, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    chance = random.Random(2)
    letters = "aabcdest'  \n\t.,!0129ÄßéİЖ漢字🙂́​  \u0085\x00\x1c"
    texts = ["".join(chance.choices(letters, k=chance.randrange(120))) for _ in range(150)]
    texts += ["".join(chance.choices("abehinorst", k=chance.randrange(200, 700))) for _ in range(20)]
    texts += ["a" * n for n in (255, 256, 257, 2000)] + [" " * 999 + "x", "\n" * 300, "<|endoftext|> isn't special", "it's 'SHE'Ll 'll''s"]
    return texts


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, library, common):
    texts = dict(enumerate([*odd_texts(), "same same same", "same same same", "", None]))
    documents = spark.createDataFrame([(k, text, "clash") for k, text in texts.items()], "key int, text string, rest string")
    encoded = byte_pairs.encode_texts(documents.select("key", "text"), RANKS, common)
    found = {row.key: (row.ids, bytes(row.decoded)) for row in byte_pairs.decode_ids(encoded, RANKS).collect()}
    assert found == {k: (library.encode_ordinary(text or ""), (text or "").encode()) for k, text in texts.items()}


def test_a_word_of_a_million_letters_or_blanks(spark):
    texts = [(" " * 1_000_000 + "x",), ("ab" * 500_000,)]
    encoded = byte_pairs.encode_texts(spark.createDataFrame(texts, "text string"), RANKS)
    found = byte_pairs.decode_ids(encoded, RANKS).collect()
    assert sorted(bytes(row.decoded) for row in found) == sorted(text.encode() for (text,) in texts)
    assert sorted(len(row.ids) for row in found) == [500_000, 1_000_000]


def test_an_empty_table_stays_empty(spark):
    assert byte_pairs.encode_texts(spark.createDataFrame([], "text string, doc_id int"), RANKS).columns == ["doc_id", "ids"]
    assert byte_pairs.encode_texts(spark.createDataFrame([], "text string, doc_id int"), RANKS).count() == 0
