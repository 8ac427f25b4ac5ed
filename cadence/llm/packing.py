"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised and cut only where they exceed a sequence. The pieces are spread over
groups of bounded size; each group starts from a first-fit-decreasing packing and improves it by
local search: moves, one-for-one and two-for-one exchanges between underfull sequences that
raise the sum of squared fills, until sequences run empty.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import lru_cache
from itertools import product
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import documents_of, stored
from cadence.llm.words import slices

#: Pieces packed together; a group wastes at most about one sequence.
GROUP_PIECES = 50_000
#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 300_000
#: A word of Latin letters (A to Z, and U+00C0 to U+00FF but for the two signs there), and the signs that may close it:
#: those of ASCII but the apostrophe, which may begin an ending such as 's.
LETTERS = "".join(map(chr, (*range(65, 91), *range(97, 123), *(c for c in range(192, 256) if c not in (215, 247)))))
CLOSING = punctuation.replace("'", "")
CLOSED_WORD = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")


class WordIds:
    """Token ids of words, as little-endian 32-bit numbers, for tokenizers that drop white space.

    Such a tokenizer never joins what white space separates, so a text's ids are those of its
    words in order, and each distinct word is encoded once.
    """

    MARK = b"\x01"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.mark = np.array(self.tokenizer.encode(self.MARK.decode(), add_special_tokens=False).ids, np.uint32)
        self.direct = self._keeps_letters()
        self.letters: dict[int, str] = {}  # each of LETTERS as the model sees it
        self.divides = self.direct and self._divides_closed_words()

    def _keeps_letters(self) -> bool:
        """Whether words of the letters a to z reach the tokenizer's model whole and unchanged.

        A probe holds every pair of letters, so a rule that changes or splits one would show.
        """
        probe = "".join(map("".join, product(ascii_lowercase, repeat=2)))
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return (
            (steps[0] is None or steps[0].normalize_str(probe) == probe)
            and (steps[1] is None or [piece for piece, _ in steps[1].pre_tokenize_str(probe)] == [probe])
            and not any(token.content.strip().isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())
        )

    def _divides_closed_words(self) -> bool:
        """Whether words of LETTERS reach the model letter by letter, whatever their case, and signs that close one by themselves.

        All letters are looked at in a row, and each before each sign.
        """

        def pieces(text: str) -> list[str]:
            steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
            text = steps[0].normalize_str(text) if steps[0] else text
            return [piece for piece, _ in steps[1].pre_tokenize_str(text)] if steps[1] else [text]

        signs = {sign: pieces(sign) for sign in CLOSING}
        self.letters = {ord(c): "".join(pieces(c)) for c in LETTERS}
        return (
            pieces(ascii_lowercase.upper()) == [ascii_lowercase]
            and pieces(LETTERS) == [LETTERS.translate(self.letters)]
            and all(pieces("a" + c + sign) == pieces("a" + c) + signs[sign] for c in LETTERS for sign in CLOSING)
            and not any(CLOSED_WORD.fullmatch(t.content.strip().encode()) for t in self.tokenizer.get_added_tokens_decoder().values())
        )

    def _ids(self, text: bytes) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not known yet. Those in capitals or with a closing sign get the ids of their parts."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, list(words)
        if not self.divides:
            return self._encode_words(new)
        whole, parts = set(), []
        for word in new:
            found = CLOSED_WORD.fullmatch(word)
            if found and (found[2] or not word.islower()):
                stem = found[1].lower()
                parts.append((word, stem, found[2]))
                whole.update((stem, found[2]) if found[2] else (stem,))
            else:
                whole.add(word)
        self._encode_words([w for w in whole if w not in self.known])
        for word, stem, sign in parts:
            if word != stem:
                self.known[word] = self.known[stem] + self.known[sign] if sign else self.known[stem]

    def _encode_words(self, new: list[bytes]) -> None:
        """Encode words: plain ones by the model alone, others many in one text with a mark between them."""
        if self.direct:
            model, others = self.tokenizer.model, []
            for word in new:
                if word.isalpha() and word.islower():  # of bytes: only a to z
                    text = word.decode()
                elif self.divides and (found := CLOSED_WORD.fullmatch(word)) and not found[2]:
                    text = word.decode().translate(self.letters)
                else:
                    others.append(word)
                    continue
                ids = [token.id for token in model.tokenize(text)]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            new = others
        plain = [w for w in new if self.MARK not in w] if len(self.mark) == 1 else []
        for at in range(0, len(plain), 2000):
            part = plain[at : at + 2000]
            ids = self._ids((b" " + self.MARK + b" ").join(part))
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids))
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends.tolist(), strict=True):
                self.known[word] = data[4 * start : 4 * end]
                start = end + 1
        for word in new:
            if word not in self.known:
                self.known[word] = self._ids(word).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        words = [t.split() for t in texts]
        self.learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32); a NULL or empty text gives one piece with
    the closing id alone.
    """
    source = documents_of(docs)
    close = int(end_id).to_bytes(4, "little")

    def run(batches):
        encoder = _word_ids(tokenizer)
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text").cast(pa.binary())]
            rows: list[list[int]] = [[], [], [], [], []]
            for a, b in slices(texts):
                for i, ids in enumerate(encoder.encode(texts[a:b]), a):
                    ids += close
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        for column, value in zip(rows, (i, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32()), *(pa.array(r, pa.int64()) for r in rows[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class _Lengths:
    """Items by length, with the largest length up to a bound found in one step."""

    def __init__(self):
        self.items: dict[int, list[int]] = {}
        self.mask = 0

    def add(self, length: int, item: int) -> None:
        self.items.setdefault(length, []).append(item)
        self.mask |= 1 << length

    def largest(self, bound: int) -> int:
        """0 if there is none."""
        return (self.mask & ((2 << bound) - 1)).bit_length() - 1 if bound > 0 and self.mask & ((2 << bound) - 1) else 0

    def take(self, length: int) -> int:
        items = self.items[length]
        item = items.pop()
        if not items:
            self.mask ^= 1 << length
        return item


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers; each bin takes the largest item that still fits."""
    left = _Lengths()
    for item, length in enumerate(lengths):
        left.add(length, item)
    bins = []
    while left.mask:
        space, content = capacity, []
        while size := left.largest(space):
            content.append(left.take(size))
            space -= size
        bins.append(content)
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search over the underfull bins until the sum of squared fills no longer rises or the
    number of bins meets the lower bound.

    For the fullest underfull bin first, the best of these is done again and again: take an item
    in, exchange an item for a longer one, or exchange one item for two that are longer together.
    The partners come from the poorest bins, which so run empty.
    """
    bound = -(-sum(lengths) // capacity)
    while len(bins) > bound:
        found = _exchanged(bins, lengths, capacity)
        if _squares(found, lengths) <= _squares(bins, lengths) or len(found) > len(bins):
            break
        bins = found
    return bins


def _squares(bins: list[list[int]], lengths: list[int]) -> int:
    return sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def _exchanged(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """One round of the search: fill the fuller bins from the poorest ones."""
    bins = [list(b) for b in bins]
    fills = [sum(lengths[i] for i in b) for b in bins]
    order = sorted((k for k, f in enumerate(fills) if f < capacity), key=fills.__getitem__)
    # Donors: the poorest bins, up to those whose content the others' gaps could take in.
    gaps, donors = sum(capacity - fills[k] for k in order), []
    while len(order) > 1 and fills[order[0]] <= gaps:
        gaps -= capacity
        donors.append(order.pop(0))
    loose = _Lengths()
    for k in donors:
        for i in bins[k]:
            loose.add(lengths[i], i)
        bins[k] = []
    for k in reversed(order if donors else []):
        while loose.mask and (gap := capacity - fills[k]):
            gain, out, come = _best_exchange(bins[k], lengths, gap, loose)
            if gain <= 0:
                break
            bins[k].extend(loose.take(size) for size in come)
            if out is not None:
                bins[k].remove(out)
                loose.add(lengths[out], out)
            fills[k] += gain
    # What the donors still hold fills as few of them as it can.
    rest = [i for items in loose.items.values() for i in items]
    again = first_fit_decreasing([lengths[i] for i in rest], capacity)
    return [b for b in bins if b] + [[rest[j] for j in b] for b in again]


def _best_exchange(content: list[int], lengths: list[int], gap: int, loose: _Lengths) -> tuple[int, int | None, tuple]:
    """(tokens gained, item that leaves, lengths that come) of the best step for one bin."""
    size = loose.largest(gap)
    best = (size, None, (size,))
    for i in content:
        if best[0] == gap:
            break
        room = lengths[i] + gap
        first = loose.largest(room)
        if first - lengths[i] > best[0]:
            best = (first - lengths[i], i, (first,))
        first = loose.largest(room - 1)
        while 2 * first > lengths[i] and best[0] < gap:
            second = loose.largest(min(first, room - first))
            if second and (second != first or len(loose.items[first]) > 1) and first + second - lengths[i] > best[0]:
                best = (first + second - lengths[i], i, (first, second))
            first = loose.largest(first - 1)
    return best


def _pack_group(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("start", "ascending")])
        lengths = table.column("length").to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        group = table.column("pack_group")[0].as_py()
        for k, content in enumerate(improve(first_fit_decreasing(lengths, capacity), lengths, capacity)):
            at = 0
            for i in content:
                sequence[i], offset[i] = (group << 32) + k, at
                at += lengths[i]
        return table.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every token of every document in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizers JSON file that drops white space. A NULL or empty text is
    its closing id alone. Repeated rows are packed each; an empty table gives no sequences.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece;
    offsets in a sequence leave no gaps.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    spread = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return spread.groupBy("pack_group").applyInArrow(
        _pack_group(capacity),
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
