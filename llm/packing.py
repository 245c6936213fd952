"""Packing documents into training sequences of a fixed length.

Texts become token ids and an end token; only documents longer than a
sequence are cut.  Pieces are dealt to groups of bounded size, and each group
is packed by itself, so the cost per token is the same for any corpus and at
most one sequence per group stays partly empty for want of pieces.

In a group the instance is first reduced: a set of pieces is fixed for good
when it provably dominates every other set with its largest piece, that is,
when exchanging pieces can turn any packing into one that has the set without
needing more sequences.  The rest is placed best-fit, longest pieces first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.stores import kept
from llm.tables import documents, text_of
from llm.tokens import WordIds, tokenizer_file

END_TOKEN = 1
SEQUENCE_TOKENS = 4096
GROUP_BYTES = 8 << 20
PART_ROWS = 100  # split into words at a time; a text takes about ten times its size as words
PIECES = "doc_id long, piece int, start long, length long, tokens binary"


class Lengths:
    """A multiset of piece lengths with the smallest and the best-fitting."""

    def __init__(self, lengths: np.ndarray):
        values, counts = np.unique(lengths, return_counts=True)
        self.sorted, self.count = values.tolist(), dict(zip(values.tolist(), counts.tolist()))

    def take(self, value: int) -> None:
        self.count[value] -= 1
        if not self.count[value]:
            del self.sorted[bisect_left(self.sorted, value)]

    def give(self, value: int) -> None:
        if not self.count[value]:
            insort(self.sorted, value)
        self.count[value] += 1

    def largest_within(self, room: int) -> int:
        """The largest length of at most ``room``; 0 if there is none."""
        at = bisect_right(self.sorted, room)
        return self.sorted[at - 1] if at else 0

    def smallest(self, n: int) -> list[int]:
        out: list[int] = []
        for value in self.sorted:
            out += [value] * min(self.count[value], n - len(out))
            if len(out) == n:
                break
        return out

    def largest_pair_within(self, room: int) -> int:
        best, low, high = 0, 0, bisect_right(self.sorted, room) - 1
        while low <= high:
            total = self.sorted[low] + self.sorted[high]
            if total > room:
                high -= 1
            else:
                if low < high or self.count[self.sorted[low]] > 1:
                    best = max(best, total)
                low += 1
        return best


def dominant_set(rest: Lengths, piece: int, capacity: int) -> list[int] | None:
    """The set with ``piece`` (already taken out) that dominates all others,
    if one of at most two pieces provably does."""
    room = capacity - piece
    partner = rest.largest_within(room)
    if not partner:
        return [piece]
    if partner == room:
        return [piece, partner]
    few = rest.smallest(3)
    if len(few) < 2 or few[0] + few[1] > room:  # one companion at most
        return [piece, partner]
    if (len(few) < 3 or sum(few) > room) and rest.largest_pair_within(room) <= partner:  # two at most, none better
        return [piece, partner]
    return None


def reduce_instance(rest: Lengths, capacity: int) -> list[list[int]]:
    """Fix dominant sets until a pass over all lengths finds none."""
    fixed: list[list[int]] = []
    found = True
    while found:
        found = False
        for piece in rest.sorted[::-1]:
            while rest.count[piece]:
                rest.take(piece)
                best = dominant_set(rest, piece, capacity)
                if best is None:
                    rest.give(piece)
                    break
                for other in best[1:]:
                    rest.take(other)
                fixed.append(best)
                found = True
    return fixed


def best_fit(rest: Lengths, capacity: int) -> list[list[int]]:
    """Place the longest pieces first, each where it leaves the least room."""
    rooms: list[int] = []
    open_sets: dict[int, list[list[int]]] = {}
    for piece in rest.sorted[::-1]:
        for _ in range(rest.count[piece]):
            at = bisect_left(rooms, piece)
            if at == len(rooms):
                room, chosen = capacity, []
            else:
                room = rooms[at]
                chosen = open_sets[room].pop()
                if not open_sets[room]:
                    del rooms[at]
            chosen.append(piece)
            left = room - piece
            if not open_sets.setdefault(left, []):
                insort(rooms, left)
            open_sets[left].append(chosen)
    return [s for sets in open_sets.values() for s in sets]


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of every piece."""
    rest = Lengths(lengths)
    sets = reduce_instance(rest, capacity) + best_fit(rest, capacity)
    placed = np.array([x for s in sets for x in s], dtype=np.int64)
    sizes = np.array([len(s) for s in sets])
    sequence = np.repeat(np.arange(len(sets)), sizes)
    ends = np.cumsum(placed)
    offset = ends - placed - np.repeat(np.concatenate([[0], ends[np.cumsum(sizes)[:-1] - 1]]), sizes)
    places, pieces = np.argsort(placed, kind="stable"), np.argsort(lengths, kind="stable")
    out = np.empty((2, len(lengths)), dtype=np.int64)
    out[:, pieces] = sequence[places], offset[places]
    return out[0], out[1]


def tokenized(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document: its place in the document and its ids as
    little-endian unsigned 32-bit numbers.  Null text counts as empty."""
    end = END_TOKEN.to_bytes(4, "little")
    width = 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept(f"words {tokenizer_path}", lambda: WordIds(tokenizer_path))
        for batch in batches:
            for first in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(first, PART_ROWS)
                texts = [cache.words(t) for t in part["text"].to_pylist()]
                cache.learn(texts)
                rows: list[tuple] = []
                for doc_id, words in zip(part["doc_id"].to_pylist(), texts):
                    ids = b"".join(map(cache.__getitem__, words)) + end
                    rows += [(doc_id, k, at // 4, (min(at + width, len(ids)) - at) // 4, ids[at:at + width])
                             for k, at in enumerate(range(0, len(ids), width))]
                columns = zip(("doc_id", "piece", "start", "length", "tokens"),
                              (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), zip(*rows))
                yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, kind, values in columns})

    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(encode, PIECES)


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Every piece with its ids, its ``sequence_id`` and its ``offset`` there.

    Repeated rows are packed once each; an empty text is one end token.  A
    group takes about ``group_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // group_bytes) or 1
    pieces = tokenized(docs, tokenizer_path, capacity).withColumn(
        "bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))  # spreads repeated rows, too

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table["length"].to_numpy(), capacity)
        base = table["bucket"][0].as_py() << 32
        return table.drop_columns("bucket").append_column("sequence_id", pa.array(sequence + base)).append_column(
            "offset", pa.array(offset))

    return pieces.groupBy("bucket").applyInArrow(place, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies, with its ids' checksum."""
    return checksummed(packed(documents(spark, base_dir), tokenizer_file("word_bpe_49k.json")))


def checksummed(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
