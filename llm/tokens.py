"""Token ids and counts by published tokenizers, a word at a time.

Both supported kinds of tokenizer never join characters across the start of
white space, so a text's tokens are the tokens of its words in order.  A
word's tokens are kept for the next time it occurs, which makes long texts
cheap.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np

from llm.stores import LONGEST, Store

CACHE_WORDS = 1 << 19


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


# Small letters that normalising leaves as they are: a to z, and those of Latin-1 in UTF-8.
LETTER = rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])"
LETTERS = re.compile(LETTER + rb"+")
# Signs after a letter are a token run of their own.
LETTER_LAST = re.compile(LETTER + rb"\Z")
SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordIds(Store):
    """Word (UTF-8) -> its ids as little-endian unsigned 32-bit numbers, for
    a tokenizer that ignores case and white space and marks ends of words.

    New words are encoded many at a time.  Words of plain letters need no
    normalising, and each ends with its only token that ends a word; between
    others stands a special token to tell them apart.  Words that end in signs
    reuse what stands before."""

    def __init__(self, path: str, mark: str = "<|endoftext|>"):
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        super().__init__(CACHE_WORDS)
        self.tokenizer, self.mark = load(path), mark
        self.mark_id = self.tokenizer.token_to_id(mark)
        self.plain = load(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def words(self, text: str) -> list[bytes]:
        data = text.encode()
        if b"<|" not in data:  # case matters in special tokens only
            data = data.lower()
        return data.replace(b"\n", b" ").split(b" ")

    def make(self, word: bytes) -> bytes:
        encoded = self.tokenizer.encode(word.decode(), add_special_tokens=False)
        return np.array(encoded.ids, dtype="<u4").tobytes()

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encode all short words of these texts that are not here yet."""
        found: dict[bytes, bytes] = {}
        ended: list[tuple[bytes, bytes, bytes]] = []
        letters: set[bytes] = set()
        others: set[bytes] = set()

        def add(word: bytes) -> None:
            if word in self or word in found:
                return
            if word in self.older:
                found[word] = self.older[word]
            elif LETTERS.fullmatch(word):
                letters.add(word)
            elif b"<|" not in word:
                others.add(word)

        for word in [w for w in set().union(*texts) if w not in self and len(w) <= LONGEST]:
            bare = word.rstrip(SIGNS)
            if len(bare) < len(word) and word not in self.older and b"<|" not in word and LETTER_LAST.search(bare[-2:]):
                ended.append((word, bare, word[len(bare):]))
                add(bare)
                add(word[len(bare):])
            else:
                add(word)
        found.update(self.encode_letters(list(letters)))
        found.update(self.encode_others(list(others)))
        ids_of = lambda w: found[w] if w in found else self[w]
        found.update([(w, ids_of(a) + ids_of(b)) for w, a, b in ended])
        self.keep(found)

    def encode_letters(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        for first in range(0, len(words), 4096):
            part = words[first:first + 4096]
            encoded = self.plain.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, dtype="<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            yield from ((w, data[a:b]) for w, a, b in zip(part, [0, *ends], ends))

    def encode_others(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        for first in range(0, len(words), 4096):
            part = words[first:first + 4096]
            text = self.mark.join(map(bytes.decode, part)) + self.mark
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (np.flatnonzero(ids == self.mark_id) * 4).tolist()
            data = ids.tobytes()
            yield from ((w, data[a:b]) for w, a, b in zip(part, [0, *[e + 4 for e in ends]], ends))


# Unicode white space.  A cut where a run of it begins never changes tokens.
SPACE = "\t-\r \x85\xa0  -     　"
SPACED_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


class WordCounts(dict):
    """Word with the white space before it -> its number of tokens."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load(path)

    def count(self, parts: list[str]) -> list[int]:
        """The number of tokens of each part of a text."""
        words = [SPACED_WORD.findall(part) for part in parts]
        new = {w for part in words for w in part if w not in self}
        if len(self) + len(new) > CACHE_WORDS:
            self.clear()
            new = {w for part in words for w in part}
        new = list(new)
        self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(self.__getitem__, part)) for part in words]
