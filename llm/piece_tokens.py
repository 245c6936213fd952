"""SentencePiece ids of whole texts by a table of prefixes, and back to text.

Merging pairs in the order of their scores gives every prefix of a word
exactly one last piece.  It is the piece that ends there and fits the last
piece before it, where two pieces fit when merging their joined characters
gives the two back.  An automaton over the vocabulary lists the pieces that
end at each character, the table keeps the one that fits, and the ids are read
off backwards from the end of the word.  The work is linear in the text, long
runs without white space included.

Works for models that merge pairs, spell unknown characters as bytes and let
white space stand only at the start of a piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.stores import Store, kept
from llm.tables import documents, text_of
from llm.token_counts import small
from llm.tokens import tokenizer_file

SPACE = "▁"  # stands for a space in pieces
# Where a text may be cut, finest first: a model takes the first way that
# leaves all its pieces whole.  Letters, a digit, other signs; or only words.
CUTS = [re.compile(rf"{SPACE}*+(?:[^\W\d_²]++|\d|(?:[^\w{SPACE}]|[_²])++)|{SPACE}++"),
        re.compile(f"{SPACE}*+[^{SPACE}]++|{SPACE}++")]
PAIRS = 1 << 20


class PieceIds(Store):
    """Word with the spaces before it -> its ids as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.library = model = SentencePieceProcessor(model_file=path)
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the model must spell unknown characters as bytes")
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        ids = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not special(i)}
        self.cut = next((cut for cut in CUTS if all(map(cut.fullmatch, ids))), None)
        if self.cut is None:
            raise ValueError("white space may only stand at the start of a piece")
        self.scores = {piece: model.get_score(i) for piece, i in ids.items()}
        self.codes = {piece: i.to_bytes(4, "little") for piece, i in ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)]
        self.n_fitting, self.fitting = 0, {piece: {} for piece in ids}  # piece -> piece before it -> whether it fits
        self.ending = ahocorasick.Automaton()
        for piece, fitting in self.fitting.items():
            self.ending.add_word(piece, (len(piece), piece, fitting))
        self.ending.make_automaton()

    def merged(self, parts: list[str]) -> list[str]:
        """Join the neighbours whose piece scores best, the first of equals,
        until no two make a piece.  For a few characters only."""
        while True:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined, default=-np.inf)
            if best == -np.inf:
                return parts
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, before: str, piece: str) -> bool:
        if self.n_fitting >= PAIRS:
            self.n_fitting = 0
            for known in self.fitting.values():
                known.clear()
        self.n_fitting += 1
        fit = self.fitting[piece][before] = self.merged([*before, *piece]) == ([before, piece] if before else [piece])
        return fit

    def make(self, word: str) -> bytes:
        last, done = [""] * (len(word) + 1), -1
        for end, (size, piece, fitting) in self.ending.iter(word):
            if end != done:
                before = last[end + 1 - size]
                fit = fitting.get(before)
                if fit or fit is None and self.fits(before, piece):
                    last[end + 1], done = piece, end
        ids, at = [], len(word)
        while at:
            if last[at]:
                ids.append(self.codes[last[at]])
                at -= len(last[at])
            else:  # no piece holds this character
                at -= 1
                ids += [self.bytes[b] for b in reversed(word[at].encode())]
        return b"".join(reversed(ids))

    def ids(self, text: str) -> bytes:
        """Ids of a whole text, the end id last."""
        return b"".join(map(self.__getitem__, self.cut.findall(self.library.normalize(text)))) + self.library.eos_id().to_bytes(4, "little")


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, the model's end id last.

    Null text counts as empty, which has the end id only.  Repeated rows give
    a row each; other columns are left out."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept(f"pieces {model_path}", lambda: PieceIds(model_path))
        for batch in small(batches):
            ids = [pieces.ids(text.as_py()) for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` of ``doc_id`` and ``ids`` with the ``text`` that the ids spell.

    Null ids count as none and spell an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model_path)
        for batch in small(batches):
            ids = batch["ids"].flatten().to_numpy(zero_copy_only=False)
            texts = [library.decode(part.tolist()) for part in np.split(ids, np.cumsum(batch["size"])[:-1])] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
    return rows.select(F.col("doc_id").cast("long"), ids.alias("ids"), F.size(ids).alias("size")).mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_piece_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many ids every document has, and digests of them and of the text
    they spell."""
    path = tokenizer_file("piece_bpe_32k.model")
    rows = decoded(encoded(documents(spark, base_dir), path), path)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
