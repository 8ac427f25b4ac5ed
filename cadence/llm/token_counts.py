"""Exact token counts of every prefix of a text, by dynamic programming over byte-pair tokens.

The encoding of a prefix ends in exactly one token: the one that may follow the last token of
the shorter prefix before it. So the count at each place is one more than at the place where its
last token begins, and questions of truncation and budget need no second encoding. Texts are
cut where the tokenizer cuts them, so the table is built once per distinct word.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cadence.llm.tables import documents_of

#: How a byte-level tokenizer of this family splits texts before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE = regex.compile(r"\s*")
#: White space that a cut at single spaces could divide.
SPACES = regex.compile(r"\s\s")
#: Entries that a Python worker remembers of each kind.
REMEMBERED = 400_000


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Remembered(dict):
    """A bounded memo: forgets everything when full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class PrefixCounter:
    """Token counts of texts and of all their prefixes for one byte-level tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.merge = tokenizer.model.tokenize
        self.tokens = frozenset(tokenizer.get_vocab(with_added_tokens=False))
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.longest = max(map(len, self.tokens))
        self.symbols = _byte_symbols()
        self.follows = _Remembered(self._follows)
        self.pieces = _Remembered(lambda piece: self.byte_counts(piece)[-1])
        self.after_space = _Remembered(lambda word: self._split_count(" " + word))

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether the encoding keeps two tokens apart and whole when they meet."""
        return [t.value for t in self.merge(pair[0] + pair[1])] == [t for t in pair if t]

    def byte_counts(self, piece: str) -> list[int]:
        """Token count of each byte prefix of one piece, from the empty one on."""
        text = "".join(map(self.symbols.__getitem__, piece.encode()))
        counts, last, tokens, follows = [0], [""], self.tokens, self.follows
        for end in range(1, len(text) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = text[start:end]
                if token in tokens and follows[last[start], token]:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def _char_counts(self, piece: str) -> list[int]:
        counts, at, found = self.byte_counts(piece), 0, []
        for char in piece:
            at += len(char.encode())
            found.append(counts[at])
        return found

    def _split_count(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, SPLIT.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of the whole text; the strings of special tokens in it count as one each."""
        for mark in self.special:
            if mark in text:
                parts = text.split(mark)
                return sum(map(self.count, parts)) + len(parts) - 1
        if SPACES.search(text):
            return self._split_count(text)
        first, *rest = text.split(" ")
        return self._split_count(first) + sum(map(self.after_space.__getitem__, rest))

    def prefixes(self, text: str) -> list[int]:
        """Tokens of text[:0], text[:1], ... to the whole text, each as if encoded on its own."""
        for mark in self.special:
            if mark in text:
                before, _, after = text.partition(mark)
                found = self.prefixes(before)
                partial = [self._plain_prefixes(before + mark[:k])[-1] for k in range(1, len(mark))]
                return found + partial + [found[-1] + 1 + n for n in self.prefixes(after)]
        return self._plain_prefixes(text)

    def _plain_prefixes(self, text: str) -> list[int]:
        found, total, run, before_run = [0], 0, "", 0
        for piece in SPLIT.findall(text):
            counts, lead = self._char_counts(piece), SPACE.match(piece).end()
            if lead:
                # A prefix that ends in white space has all of it in one piece.
                before_run = before_run if run else total
                run += piece[:lead]
                found += [before_run + n for n in self._char_counts(run)[-lead:]]
            if piece in ("'re", "'ve", "'ll"):
                counts[1] = 2  # not yet a contraction: an apostrophe and a letter
            found += [total + n for n in counts[lead:]]
            if lead < len(piece):
                run = ""
            total += counts[-1]
        return found

    def measure(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the whole text, and characters of its longest prefix that has at most ``limit``."""
        if SPACES.search(text) or any(mark in text for mark in self.special):
            total = self.count(text)
            if total <= limit:
                return total, len(text)
            return total, max(i for i, n in enumerate(self.prefixes(text)) if n <= limit)
        first, *rest = text.split(" ")
        upto = list(accumulate(map(self.after_space.__getitem__, rest), initial=self._split_count(first)))
        if upto[-1] <= limit:
            return upto[-1], len(text)
        # The budget ends within the first word that goes beyond it.
        k = bisect_right(upto, limit)
        before, word = (upto[k - 1], " " + rest[k - 1]) if k else (0, first)
        at = len(first) + sum(len(w) + 1 for w in rest[: k - 1]) if k else 0
        return upto[-1], at + max(i for i, n in enumerate(self.prefixes(word)) if before + n <= limit)

    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest prefix that has at most ``limit`` tokens."""
        return self.measure(text, limit)[1]


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, prefixes: bool = False) -> DataFrame:
    """Size in bytes and tokens of every document, and how much of it a token budget holds.

    ``tokenizer`` is the path of a byte-level tokenizers JSON file. A NULL text counts as empty; repeated rows
    are counted each; other columns are ignored.

    Returns (doc_id, n_bytes, n_tokens, fit_chars): fit_chars is the length of the longest prefix
    of at most ``limit`` tokens. With ``prefixes``, prefix_tokens holds the token count of every
    prefix, by its length in characters.
    """
    source = documents_of(docs)
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, fit_chars long"

    def run(batches):
        counter = prefix_counter(tokenizer)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            found = [(len(t.encode()), *counter.measure(t, limit)) for t in texts]
            arrays = [batch.column("doc_id"), *(pa.array([row[k] for row in found], pa.int64()) for k in range(3))]
            names = ["doc_id", "n_bytes", "n_tokens", "fit_chars"]
            if prefixes:
                arrays.append(pa.array(map(counter.prefixes, texts), pa.list_(pa.int32())))
                names.append("prefix_tokens")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return source.mapInArrow(run, schema + ", prefix_tokens array<int>" * prefixes)
