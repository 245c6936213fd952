"""SentencePiece ids against the library's own, on made-up texts."""

import random

import pytest

from llm import piece_tokens
from llm.tokens import tokenizer_file

PATH = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return piece_tokens.PieceIds(PATH)


def ids_of(pieces, text):
    data = pieces.ids(text)
    return [int.from_bytes(data[k:k + 4], "little") for k in range(0, len(data), 4)]


def test_ids_are_the_librarys(pieces):
    rng = random.Random(3)
    parts = ["the", "ing", "th", "e", "n", " ", "  ", "\n", "\t", "▁", "é", "漢字", "😀", "\x00", "<s>", "</s>", "<0x41>", "1234",
             ",", ".", "%%%", "　", "é", "AKIA", "tion", " " * 19, "zzz"]
    texts = ["", " ", "▁", "a", *["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]]
    for text in texts:
        assert ids_of(pieces, text) == pieces.library.encode(text, add_eos=True), repr(text)


def test_long_text_without_spaces(pieces):
    rng = random.Random(4)
    text = "".join(rng.choices("漢字かなthe", k=300_000))
    before = len(pieces)
    assert ids_of(pieces, text) == pieces.library.encode(text, add_eos=True)
    assert len(pieces) == before


def test_small_store_changes_nothing(pieces):
    small = piece_tokens.PieceIds(PATH)
    small.entries = 7
    text = " ".join(f"word{k % 11} common" for k in range(200))
    assert ids_of(small, text) == pieces.library.encode(text, add_eos=True)
    assert len(small) <= 7 and len(small.older) <= 7


def test_rows_there_and_back(spark, pieces):
    texts = [None, "", "two  words", "two  words", "x" * 50_000, " \n "]
    df = spark.createDataFrame([(k // 2 or None, t, [1]) for k, t in enumerate(texts)], "doc_id int, text string, ids array<int>")
    for rows in (df, df.limit(0)):
        got = piece_tokens.decoded(piece_tokens.encoded(rows, PATH), PATH).collect()
        assert sorted(r.text for r in got) == sorted(r.text or "" for r in rows.collect())
        assert all(list(r.ids) == pieces.library.encode(r.text, add_eos=True) for r in got)
