"""Token counts that follow edits without encoding a document again.

A document is cut into leaves of about ``LEAF_CHARS`` characters where a run of
white space begins; tokens never span such a place.  A segment tree over the
leaves holds sums of characters and tokens.  An edit finds its leaves by
descending the character sums, encodes them again, together with a neighbour
if the edit moved white space to or from their border, and updates the sums
above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import text_of
from llm.tokens import CUT, WordCounts

LEAF_CHARS = 512


def leaves(text: str) -> list[str]:
    out, at = [], 0
    while at < len(text):
        cut = CUT.search(text, at + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        out.append(text[at:end])
        at = end
    return out


class CountTree:
    """Sums of (characters, tokens) as a binary heap: node k has the children
    2k and 2k + 1, the leaves come last."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = 1 << max(len(chars) - 1, 0).bit_length()
        pad = [0] * (self.size - len(chars))
        self.chars, self.tokens = [0] * self.size + chars + pad, [0] * self.size + tokens + pad
        for k in range(self.size - 1, 0, -1):
            self.add_up(k)

    @classmethod
    def stored(cls, chars: list[int], tokens: list[int]) -> CountTree:
        tree = cls.__new__(cls)
        tree.size, tree.chars, tree.tokens = len(chars) // 2, chars, tokens
        return tree

    def add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        k, start = 1, 0
        position = max(0, min(position, self.chars[1] - 1))
        while k < self.size:
            k *= 2
            if position - start >= self.chars[k]:
                start += self.chars[k]
                k += 1
        return k - self.size, start

    def put(self, first: int, chars: list[int], tokens: list[int]) -> None:
        touched = range(first + self.size, first + self.size + len(chars))
        self.chars[touched.start:touched.stop], self.tokens[touched.start:touched.stop] = chars, tokens
        while touched.start > 1:
            touched = range(touched.start // 2, (touched.stop - 1) // 2 + 1)
            for k in touched:
                self.add_up(k)


def apply_edit(text: str, tree: CountTree, start: int, removed: int, inserted: str, counts: WordCounts) -> tuple[str, CountTree, int]:
    """The edited text, its tree and how many characters were encoded."""
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    edited = text[:start] + inserted + text[end:]
    first, begin = tree.leaf_at(start)
    last, at = tree.leaf_at(max(start, end - 1))
    stop, moved = at + tree.chars[last + tree.size], len(edited) - len(text)
    white = lambda c: CUT.search("x" + c) is not None
    if begin > 0 and begin < stop + moved and not white(edited[begin]):
        first, begin = tree.leaf_at(begin - 1)
    if stop < len(text) and begin < stop + moved and white(edited[stop + moved - 1]):
        last, at = tree.leaf_at(stop)
        stop = at + tree.chars[last + tree.size]
    parts = leaves(edited[begin:stop + moved])
    chars, tokens, slots = list(map(len, parts)), counts.count(parts), last - first + 1
    if len(parts) <= slots:
        pad = [0] * (slots - len(parts))
        tree.put(first, chars + pad, tokens + pad)
    else:  # more leaves than before: build the sums anew, encode nothing more
        old = tree.size
        tree = CountTree(tree.chars[old:old + first] + chars + tree.chars[old + last + 1:],
                         tree.tokens[old:old + first] + tokens + tree.tokens[old + last + 1:])
    return edited, tree, stop + moved - begin


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that few documents are held as objects."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


TREE = "tree_chars array<int>, tree_tokens array<int>"


def counted(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``text``, ``n_tokens`` and the tree of every row.  Null
    text counts as empty.  An ``edits`` column is passed on."""
    extra = [c for c in docs.columns if c == "edits"]
    rows = docs.select("doc_id", text_of(docs).alias("text"), *extra)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(tokenizer_path)
        for batch in small(batches):
            trees = []
            for text in batch["text"]:
                parts = leaves(text.as_py())
                trees.append(CountTree(list(map(len, parts)), counts.count(parts)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.tokens[1] for t in trees], pa.int64()), pa.array([t.chars for t in trees], pa.list_(pa.int32())),
                 pa.array([t.tokens for t in trees], pa.list_(pa.int32()))],
                [*batch.schema.names, "n_tokens", "tree_chars", "tree_tokens"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(count, f"{kinds}, n_tokens long, {TREE}")


def recounted(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits`` to what ``counted`` returned for it.

    ``edits`` is an array of (start, removed, inserted), applied in order;
    places outside the text mean its nearest end.  Returns the new text, count
    and tree, and ``n_encoded``, the characters that were encoded again."""

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(tokenizer_path)
        for batch in small(batches):
            done = []
            for row in batch.to_pylist():
                text, tree, encoded = row["text"], CountTree.stored(row["tree_chars"], row["tree_tokens"]), 0
                for e in row["edits"] or []:
                    text, tree, n = apply_edit(text, tree, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", counts)
                    encoded += n
                done.append((text, tree.tokens[1], tree.chars, tree.tokens, row["n_tokens"], encoded))
            kinds = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(values, kind) for values, kind in zip(zip(*done), kinds)]],
                ["doc_id", "text", "n_tokens", "tree_chars", "tree_tokens", "n_tokens_before", "n_encoded"])

    rows = rows.withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(recount, f"doc_id long, text string, n_tokens long, {TREE}, n_tokens_before long, n_encoded long")
