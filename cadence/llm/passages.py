"""Remove passages that the corpus repeats, by automata over confirmed recurring passages.

1. Every window of consecutive words gets a hash, and an anchor: the smallest hash among the
   short phrases inside it. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so a run of windows travels as one row to the task that owns its anchor.
   Windows that repeat within one batch of documents are settled there, and only one witness of
   each goes on, so large groups of copies shrink before the shuffle. Windows around a very common
   phrase travel alone, each to the task that owns its own hash.
2. The owner of an anchor confirms which windows recur.
3. Back at the documents, each batch compiles the recurring passages it holds into small
   Aho-Corasick automata and streams its texts through them to locate every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import documents_of, text_key, with_document
from cadence.llm.words import mix, sequence_hashes, slices, spaced, word_hashes, words_left

#: Pattern characters in one automaton; bounds its memory to some tens of MB.
SHARD_CHARS = 400_000
#: Runs of one anchor from which on its windows are dealt out by their own hashes; bounds what a task remembers.
CROWDED = 10_000
#: Bytes kept of a window's hash, beside the 8 of its anchor.
CODE = 6


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    best, have = values, 1
    while have * 2 <= width:
        best, have = np.minimum(best[:-have], best[have:]), have * 2
    rest = width - have
    return np.minimum(best[:-rest], best[rest:]) if rest else best


def _runs(breaks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that begin after each True in ``breaks`` (between neighbours)."""
    starts = np.append(0, np.flatnonzero(breaks) + 1)
    return starts, np.append(starts[1:], size)


def _packed(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The first CODE bytes of each run's window hashes, as one binary value per run."""
    data = np.ascontiguousarray(codes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :CODE]).reshape(-1)
    edges = np.append(starts, ends[-1]).astype(np.int32) * CODE
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])


def _anchor_counts(window: int):
    """Runs of each anchor, counted in slices of the texts; an anchor's single run in a slice is left out.

    The counts only decide how windows are dealt out, so they may be somewhat low.
    """
    phrase = max(1, window // 3)

    def run(batches):
        for batch in batches:
            texts = [spaced(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            for a, b in slices(texts, 1 << 22):
                hashes, counts = word_hashes(texts[a:b])
                if len(hashes) < window:
                    continue
                anchors = window_minimum(sequence_hashes(hashes, phrase), window - phrase + 1)
                whole = np.flatnonzero(words_left(counts)[: len(anchors)] >= window)
                if not len(whole):
                    continue
                anchors = anchors[whole]
                starts, _ = _runs((anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1] + 1), len(whole))
                found, n = np.unique(anchors[starts], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["anchor", "n"])

    return run


def crowded_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """Anchors with more than CROWDED runs, in order; there is at most one for so many runs."""
    counts = docs.select("text").mapInArrow(_anchor_counts(window), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = [row["anchor"] for row in counts.where(F.col("n") > CROWDED).select("anchor").collect()]
    return np.sort(np.array(found, np.int64).view(np.uint64))


def _anchored_windows(window: int, crowded: np.ndarray):
    """Runs of windows by anchor, and the runs already known to recur (those have no codes).

    A window with a crowded anchor gets one made of its own hash instead.
    """
    phrase = max(1, window // 3)

    def run(batches):
        for batch in batches:
            texts = [spaced(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            for a, b in slices(texts, 1 << 22):
                hashes, counts = word_hashes(texts[a:b])
                if len(hashes) < window:
                    continue
                codes = sequence_hashes(hashes, window)
                anchors = window_minimum(sequence_hashes(hashes, phrase), window - phrase + 1)
                whole = np.flatnonzero(words_left(counts)[: len(codes)] >= window)
                if not len(whole):
                    continue
                codes, anchors = codes[whole], anchors[whole]
                if len(crowded):
                    anchors = np.where(np.isin(anchors, crowded), mix(codes + anchors), anchors)
                owner = np.repeat(np.arange(a, b), counts)[whole]
                first = whole - (np.cumsum(counts) - counts)[owner - a]

                order = np.argsort(codes, kind="stable")
                same = codes[order[1:]] == codes[order[:-1]]
                later, known = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
                later[order[1:][same]] = True
                known[order[1:][same]] = known[order[:-1][same]] = True

                for pick, settled in ((np.flatnonzero(~later), False), (np.flatnonzero(known), True)):
                    if not len(pick):
                        continue
                    o, f, n = owner[pick], first[pick], anchors[pick]
                    breaks = (o[1:] != o[:-1]) | (f[1:] != f[:-1] + 1)
                    starts, ends = _runs(breaks if settled else breaks | (n[1:] != n[:-1]), len(pick))
                    rows = pa.array(o[starts])
                    # Settled runs need no owner, so they are spread evenly.
                    owners = mix(starts.astype(np.uint64) + n[starts]) if settled else n[starts]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(owners.view(np.int64)),
                            ids.take(rows),
                            keys.take(rows),
                            pa.array(f[starts].astype(np.int32)),
                            pa.array((ends - starts).astype(np.int32)),
                            pa.nulls(len(starts), pa.binary()) if settled else _packed(codes[pick], starts, ends),
                        ],
                        ["anchor", "doc_id", "text_key", "first", "n", "codes"],
                    )

    return run


def _recurring_runs(batches):
    """Runs of windows that occur more than once; rows arrive sorted by anchor.

    Groups are cut from the stream at changes of the anchor. For a group that goes on over many
    batches only the distinct window hashes are remembered, each with its first place.
    """
    names = ["doc_id", "text_key", "first", "n"]
    last, remembered = None, {}

    for batch in batches:
        if not batch.num_rows:
            continue
        known = batch.column("codes").is_null()
        settled = batch.filter(known)
        if settled.num_rows:
            yield settled.select(names)
        batch = batch.filter(batch.column("codes").is_valid())
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        n = batch.column("n").to_numpy().astype(np.int64)
        column = batch.column("codes")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, CODE)
        codes = np.zeros((len(raw), 8), np.uint8)
        codes[:, :CODE] = raw
        codes = codes.view("<u8").reshape(-1)
        row = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + batch.column("first").to_numpy()[row]

        order = np.lexsort((codes, anchor[row]))
        c, k = codes[order], anchor[row][order]
        same = (c[1:] == c[:-1]) & (k[1:] == k[:-1])
        hit = np.zeros(len(codes), bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True

        # The first group may continue the last one of the batch before.
        if anchor[0] == last:
            group = np.flatnonzero(anchor[row] == last)
            earlier = []
            for i, code in zip(group.tolist(), codes[group].tolist()):
                place_before = remembered.get(code, False)
                if place_before is not False:
                    hit[i] = True
                    if place_before is not None:
                        earlier.append(place_before)
                        remembered[code] = None
            if earlier:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, batch.schema.field(name).type) for x, name in zip(zip(*earlier), names)], names
                )
        if anchor[-1] != last:
            last, remembered = anchor[-1], {}
        group = np.flatnonzero(anchor[row] == last)
        ids, keys = batch.column("doc_id"), batch.column("text_key")
        for i in group.tolist():
            code, r = int(codes[i]), int(row[i])
            if code not in remembered:
                remembered[code] = None if hit[i] else (ids[r].as_py(), keys[r].as_py(), int(place[i]), 1)

        found = np.flatnonzero(hit)
        if len(found):
            r, p = row[found], place[found]
            starts, ends = _runs((r[1:] != r[:-1]) | (p[1:] != p[:-1] + 1), len(found))
            rows = pa.array(r[starts])
            yield pa.RecordBatch.from_arrays(
                [ids.take(rows), keys.take(rows), pa.array(p[starts].astype(np.int32)), pa.array((ends - starts).astype(np.int32))],
                names,
            )


def _tiles(runs: list[dict], window: int) -> list[int]:
    """First words of recurring windows that together cover every run."""
    found, upto = [], -1
    for first, n in sorted((r["first"], r["n"]) for r in runs):
        at = max(first, upto)
        while at < first + n - 1:
            found.append(at)
            at += window
        found.append(first + n - 1)
        upto = max(upto, first + n)
    return sorted(set(found))


def _covered(texts: list[str], tiles: list[list[int]], edges: list[np.ndarray], window: int) -> list[np.ndarray]:
    """Mark the words of each text that lie in any passage cut from these texts."""
    automaton = ahocorasick.Automaton()
    for text, firsts, edge in zip(texts, tiles, edges):
        for first in firsts:
            passage = text[edge[first] : edge[first + window] + 1]
            automaton.add_word(passage, len(passage))
    automaton.make_automaton()
    covered = []
    for text, edge in zip(texts, edges):
        marks = np.zeros(len(edge), np.int32)
        found = np.array([(end + 1 - size, end) for end, size in automaton.iter(text)], np.int64).reshape(-1, 2)
        np.add.at(marks, np.searchsorted(edge, found[:, 0]), 1)
        np.add.at(marks, np.searchsorted(edge, found[:, 1]), -1)
        covered.append(np.cumsum(marks)[:-1] > 0)
    return covered


def _without_passages(window: int):
    """Cut every occurrence of the batch's recurring passages out of its texts."""

    def flush(texts, tiles, edges, at, kept, removed):
        if not at:
            return
        for i, text, cut in zip(at, texts, _covered(texts, tiles, edges, window)):
            words = text[1:-1].split(" ")
            kept[i] = " ".join(w for w, c in zip(words, cut.tolist()) if not c).encode("latin-1")
            removed[i] = int(cut.sum())

    def run(batches):
        for batch in batches:
            kept = [spaced(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            n_words = [t.count(b" ") + 1 if t else 0 for t in kept]
            removed = [0] * len(kept)
            texts, tiles, edges, at, size = [], [], [], [], 0
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                if not runs:
                    continue
                # One character per byte, and a space on both sides of every word.
                text = f" {kept[i].decode('latin-1')} "
                texts.append(text)
                edges.append(np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32))
                tiles.append(_tiles(runs, window))
                at.append(i)
                size += sum(edges[-1][f + window] - edges[-1][f] for f in tiles[-1])
                if size > SHARD_CHARS:
                    flush(texts, tiles, edges, at, kept, removed)
                    texts, tiles, edges, at, size = [], [], [], [], 0
            flush(texts, tiles, edges, at, kept, removed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return run


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every document without the words of passages that occur anywhere else, itself included.

    A passage is ``window`` consecutive words; words are separated by ASCII white space and
    compared unchanged. All occurrences go, and all are judged on the input. NULL and empty
    texts have no words and become empty texts. Repeated rows repeat each other's passages.
    Other columns are ignored.

    Returns (doc_id, n_words, n_removed, text), the kept words joined by one space.
    """
    keyed = documents_of(docs).withColumn("text_key", text_key())
    kind = keyed.schema["doc_id"].dataType.simpleString()
    runs = (
        keyed.mapInArrow(_anchored_windows(window, crowded_anchors(keyed, window)), f"anchor long, doc_id {kind}, text_key long, first int, n int, codes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_recurring_runs, f"doc_id {kind}, text_key long, first int, n int")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    )
    return (
        with_document(keyed, runs)
        .select("doc_id", "text", "runs")
        .mapInArrow(_without_passages(window), f"doc_id {kind}, n_words long, n_removed long, text string")
    )
