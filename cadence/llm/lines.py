"""Remove lines that repeat or nearly repeat other lines anywhere in the corpus.

Each distinct line gets a MinHash signature of its character shingles. Bands of the signature bring
similar lines of about equal size together, their exact Jaccard similarity is checked on the texts,
and a distributed union-find joins the similar lines into components. One line of each component
stays: the first by document id and place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.components import smallest_reached
from cadence.llm.prefix_tree import similar_links
from cadence.llm.similar_sets import similar_groups
from cadence.llm.tables import documents_of, stored, text_key, with_document
from cadence.llm.words import mix

#: Short enough that a line of 60 characters with one of them changed is still similar.
SHINGLE = 5
#: Bands of four: a pair of similarity 0.8 meets in some band with a chance of 99.5 %.
BANDS, ROWS = 10, 4
#: Three bits of each signature slot, its mark, go along with a line: those of this many slots in one number.
MARKS = BANDS * ROWS // 2
#: Lines of similarity 0.8 that share a band differ in 6 marks on average, and in more than this many once in
#: 119,000 pairs. Unrelated lines that share one differ in fewer so seldom that a large band doesn't connect them.
MARKS_APART = 17
#: Families of up to this many lines are divided by their marks, those up to SQUARED by looking at all pairs at once.
DIVIDED, SQUARED = 50_000, 1000
#: Numbers in a table of lines and their shingles.
CELLS = 1 << 21
#: A band is a hash above this many bits for the number of distinct shingles of the line.
SIZE_BITS = 24
#: Bits of the filter of wanted lines that goes to every task. When it fills up, texts that nobody
#: asked for pass too, at worst each line once; the result stays the same.
FILTER_BITS = 24
#: Bytes of text that a task looks at together.
SLICE_BYTES = 1 << 20


def _text_slices(batch: pa.RecordBatch):
    """Parts of a batch with about SLICE_BYTES of text each, so only that much is unpacked at once."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if a < b:
            yield batch.slice(a, b - a)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(line number, hash) of every run of SHINGLE characters; every line has at least that many."""
    points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    total = len(points) - SHINGLE + 1
    hashes = np.zeros(total, np.uint64)
    for k in range(SHINGLE):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += points[k : k + total]
    inside = np.repeat(np.cumsum(sizes), sizes)[:total] - np.arange(total) >= SHINGLE
    return np.repeat(np.arange(len(lines)), sizes)[:total][inside], mix(hashes[inside])


def slot_marks(table: np.ndarray) -> np.ndarray:
    """The marks of each signature in two numbers: the first bits of all its slots, then the second and third ones."""
    bits = mix(table) >> np.uint64(61)
    apart = sum((bits >> np.uint64(k) & np.uint64(1)) << np.uint64(k * MARKS) for k in range(3))
    placed = apart.reshape(len(table), 2, MARKS) << np.arange(MARKS, dtype=np.uint64)
    return placed.sum(axis=2, dtype=np.uint64).view(np.int64).T


def line_bands(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sketch and band hashes of each line; every line has at least SHINGLE characters.

    The sketch is the number of distinct shingles and two numbers that hold the marks.

    One hash per shingle: its low half picks a slot of the signature, the smallest high half
    in a slot is kept, and slots left empty borrow from the next full one.
    """
    slots = BANDS * ROWS
    owner, hashes = shingle_hashes(lines)
    slot = owner.astype(np.uint64) * np.uint64(slots) + (((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(slots)) >> np.uint64(32))
    keys = np.sort((slot << np.uint64(32)) | (hashes >> np.uint64(32)))
    slot = (keys >> np.uint64(32)).astype(np.int64)
    sizes = np.bincount(slot[np.append(True, keys[1:] != keys[:-1])] // slots, minlength=len(lines))
    first = np.append(True, slot[1:] != slot[:-1])
    table = np.zeros(len(lines) * slots, np.uint64)
    table[slot[first]] = (keys[first] & np.uint64(0xFFFFFFFF)) + np.uint64(1)
    table = table.reshape(-1, slots)
    for _ in range(slots):
        empty = table == 0
        if not empty.any():
            break
        lent = np.roll(table, -1, axis=1)
        table[empty] = np.where(lent > 0, lent + (np.uint64(1) << np.uint64(33)), 0)[empty]
    sketches = np.stack([np.minimum(sizes, (1 << SIZE_BITS) - 1), *slot_marks(table)])
    bands = np.zeros((len(lines), BANDS), np.uint64)
    for r in range(ROWS):
        bands = mix(bands + table[:, r::ROWS])
    return sketches, mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def _line_hash(line: str) -> int:
    """The same as Spark's xxhash64 of the string."""
    value = xxhash.xxh64_intdigest(line.encode(), 42)
    return value - (1 << 64) if value >> 63 else value


def _line_places(batches):
    """Every line with a word: its document, place and hash, and its marks and bands once in a batch."""
    for whole in batches:
        seen: set[int] = set()
        for batch in _text_slices(whole):
            rows, places, hashes, news, at = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for place, line in enumerate((text or "").split("\n")):
                    if line and not line.isspace():
                        value = _line_hash(line)
                        if value not in seen:
                            seen.add(value)
                            if len(line) >= SHINGLE:
                                news.append(line)
                                at.append(len(rows))
                        rows.append(i)
                        places.append(place)
                        hashes.append(value)
            offsets, sketches = np.zeros(len(rows) + 1, np.int32), np.zeros((3, len(rows)), np.int64)
            offsets[np.array(at, np.int64) + 1] = BANDS
            bands = np.empty(0, np.int64)
            if news:
                sketches[:, at], bands = line_bands(news)
                bands = bands.view(np.int64) >> SIZE_BITS << SIZE_BITS | sketches[0, at, None]
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(take),
                    batch.column("text_key").take(take),
                    pa.array(places, pa.int32()),
                    pa.array(hashes, pa.int64()),
                    pa.array(sketches[1]),
                    pa.array(sketches[2]),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(bands.reshape(-1))),
                ],
                ["doc_id", "text_key", "place", "line", "marks", "more_marks", "bands"],
            )


def _band_families(percent: int):
    """The lines that may be similar to another one of their band: (family, line, size).

    Rows arrive sorted by band and size. A line much larger than the one before it can't be similar
    to any earlier one, so a new family starts there. A family of any size passes without being held.
    """

    def families(batches):
        held = None  # the last row, whose follower isn't known yet: its columns, its family, whether it is linked to the row before
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy() for c in ("band", "line", "marks", "more_marks")])
            if held:
                rows = np.append(held[0], rows, axis=1)
            again = np.append(False, (rows[:2, 1:] == rows[:2, :-1]).all(axis=0))
            rows = rows[:, ~again]
            band, size, line = rows[0] >> SIZE_BITS, rows[0] & ((1 << SIZE_BITS) - 1), rows[1]
            linked = np.append(False, (band[1:] == band[:-1]) & (100 * size[:-1] >= percent * size[1:]))
            starts = np.maximum.accumulate(np.where(linked, 0, np.arange(len(band))))
            family = mix((band[starts] ^ line[starts]).view(np.uint64)).view(np.int64)
            if held:
                linked[0] = held[2]
                family[starts == 0] = held[1]
            meets = (linked | np.append(linked[1:], False))[:-1]
            yield np.stack([family, size, *rows[1:]])[:, :-1][:, meets]
            held = (rows[:, -1:], family[-1], linked[-1])
        if held and held[2]:
            yield np.stack([[held[1]], held[0][0] & ((1 << SIZE_BITS) - 1), *held[0][1:]])

    def run(batches):
        for family, size, line, *_ in _divided(families(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(family), pa.array(line), pa.array(size.astype(np.int32))], ["family", "line", "size"])

    return run


def _divided(parts):
    """Divide families into groups of lines with close marks, and leave out lines that are close to no other.

    Families arrive one after another, as columns of (family, size, line, marks, more marks). Very large
    ones pass as they are.
    """
    held, crowded = np.empty((5, 0), np.int64), None
    for part in parts:
        rows = np.append(held, part, axis=1)
        family = rows[0]
        if not len(family):
            continue
        last = int(np.flatnonzero(np.append(True, family[1:] != family[:-1]))[-1])
        if len(family) - last > DIVIDED or family[last] == crowded:
            crowded, last = family[last], len(family)
        held = rows[:, last:]  # the family may go on
        yield _close_lines(rows[:, :last], crowded)
    yield _close_lines(held, crowded)


def _marks_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many marks lines differ; a and b hold the marks in two rows."""
    one, two = (np.bitwise_count((d | d >> MARKS | d >> 2 * MARKS) & ((1 << MARKS) - 1)) for d in (a[0] ^ b[0], a[1] ^ b[1]))
    return one + two


def _close_lines(rows: np.ndarray, crowded: int | None) -> np.ndarray:
    """The rows of whole families that have close marks in their family, with a new family for each connected group."""
    family, marks = rows[0], rows[3:]
    reach, links = 4, []
    for d in range(1, reach + 1):
        near = np.flatnonzero((family[d:] == family[:-d]) & (_marks_apart(marks[:, d:], marks[:, :-d]) <= MARKS_APART))
        links.append((near, near + d))
    cuts = np.flatnonzero(np.append(True, family[1:] != family[:-1])) if len(family) else np.empty(0, np.int64)
    ends = np.append(cuts[1:], len(family))
    large = (ends - cuts > reach + 1) & (family[cuts] != crowded)
    for a, b in zip(cuts[large].tolist(), ends[large].tolist()):
        own = marks[:, a:b]
        if b - a <= SQUARED:
            one, two = np.nonzero(_marks_apart(own[:, :, None], own[:, None, :]) <= MARKS_APART)
            later = two > one
            links.append((a + one[later], a + two[later]))
        else:
            links.append(a + _tree_of_close(own))
    nodes, roots = smallest_reached(*np.concatenate(links, axis=1))
    first = np.arange(len(family))
    first[nodes] = roots
    keep = family == crowded
    keep[nodes] = keep[roots] = True
    group = mix((family ^ rows[2][first]).view(np.uint64)).view(np.int64)
    return np.stack([np.where(family == crowded, family, group), *rows[1:]])[:, keep]


def _tree_of_close(marks: np.ndarray) -> np.ndarray:
    """Links that connect all lines with close marks. A line that was reached leaves the search."""
    left, queue, links = np.arange(marks.shape[1]), [], [np.empty((2, 0), np.int64)]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        node = queue.pop()
        near = _marks_apart(marks[:, node, None], marks[:, left]) <= MARKS_APART
        if near.any():
            found, left = left[near], left[~near]
            links.append(np.stack([np.full(len(found), node), found]))
            queue.extend(found.tolist())
    return np.concatenate(links, axis=1)


def _wanted_texts(bits: np.ndarray):
    """(set_key, value) of the lines whose hash and document pass the filter."""

    def run(batches):
        for whole in batches:
            for batch in _text_slices(whole):
                found: dict[int, str] = {}
                for text, key in zip(batch.column("text").to_pylist(), batch.column("text_key").to_pylist()):
                    for line in (text or "").split("\n"):
                        if len(line) >= SHINGLE:
                            value = _line_hash(line)
                            place = (value ^ key) & ((1 << FILTER_BITS) - 1)
                            if int(bits[place >> 6]) >> (place & 63) & 1:
                                found[value] = line
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["set_key", "value"])

    return run


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for the low bits of each key."""
    place = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    words = keys.select(F.shiftright(place, 6).alias("w"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("b"))
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for w, b in words.groupBy("w").agg(F.bit_or("b")).collect():
        bits[w] = np.uint64(b & 0xFFFFFFFFFFFFFFFF)
    return bits


def line_sets(column: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each line."""
    lines = column.to_pylist()
    if not lines:
        return []
    owner, hashes = shingle_hashes(lines)
    cuts = np.flatnonzero(np.diff(owner)) + 1
    for part in np.split(hashes, cuts):
        part.sort()
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
    return np.split(hashes[first], np.cumsum(first)[cuts - 1])


def line_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar lines. Families that aren't very large take matrix products."""
    if len(sets) > SQUARED:
        return similar_links(sets, percent)
    if len(sets) == 2:
        members = np.sort(np.concatenate(sets))
        overlap = np.count_nonzero(members[1:] == members[:-1])
        return [[0, 1]] if (100 + percent) * overlap >= percent * len(members) else []
    sizes = np.array([len(s) for s in sets])
    members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(members)
    members, owner = members[order], owner[order]
    again = members[1:] == members[:-1]
    shared = np.append(False, again) | np.append(again, False)  # a member of one set only counts in its size
    owner, column = owner[shared], np.cumsum(np.append(True, ~again))[shared]
    column = np.cumsum(np.append(0, column[1:] != column[:-1]))[: len(owner)]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = CELLS // len(sets)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        overlap += table @ table.T
    similar = np.argwhere(np.triu((100 + percent) * overlap >= percent * (sizes[:, None] + sizes), 1))
    if len(similar) > 10 * len(sets):
        similar = np.stack(smallest_reached(*similar.T), axis=1)
    return similar.tolist()


def line_groups(keyed: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of the lines that share a band and are similar."""
    banded = lines.select(F.explode("bands").alias("band"), "line", "marks", "more_marks").repartition(F.shiftright("band", SIZE_BITS))
    banded = banded.sortWithinPartitions("band", "line")
    members = stored(banded.mapInArrow(_band_families(percent), "family long, line long, size int"), "line-families")
    # Near copies meet in most bands: families with the same members are compared once.
    own = Window.partitionBy("family")
    same = F.xxhash64(F.count("*").over(own), F.min("line").over(own), F.max("line").over(own), F.bit_xor(F.xxhash64("line")).over(own))
    members = stored(members.select(same.alias("family"), F.col("line").alias("set_key"), "size").distinct(), "line-members")

    wanted = members.select("set_key").distinct()
    first = lines.join(wanted, lines["line"] == wanted["set_key"]).groupBy("line").agg(F.min("text_key").alias("text_key"))
    bits = _filter(first.select(F.col("line").bitwiseXOR(F.col("text_key")).alias("key")))
    texts = keyed.select("text", "text_key").mapInArrow(_wanted_texts(bits), "set_key long, value string").dropDuplicates(["set_key"])
    return similar_groups(members, stored(texts, "line-texts"), line_sets, percent, links_of=line_links)


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Places of the lines to remove from each document: (doc_id, text_key, places from 0)."""
    keyed = documents_of(docs).withColumn("text_key", text_key())
    kind = keyed.schema["doc_id"].dataType.simpleString()
    lines = stored(keyed.mapInArrow(_line_places, f"doc_id {kind}, text_key long, place int, line long, marks long, more_marks long, bands array<long>"), "lines")
    groups = line_groups(keyed, lines, round(100 * similarity))

    placed = stored(
        lines.join(groups, lines["line"] == groups["node"], "left").select(
            "doc_id", "text_key", "place", F.coalesce("component", "line").alias("line")
        ),
        "line-components",
    )
    place = F.struct("doc_id", "text_key", "place")
    keepers = stored(
        placed.groupBy("line").agg(F.min(place).alias("keep"), F.count("*").alias("n")).where("n > 1").select("line", "keep"), "line-keepers"
    )
    return (
        placed.join(keepers, "line")
        .where(~place.eqNullSafe(F.col("keep")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("place").alias("places"))
    )


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without lines that repeat or nearly repeat an earlier one, in the same columns.

    Lines are compared by the Jaccard similarity of their character shingles; lines shorter than a
    shingle only repeat exactly. Lines without a word always stay. Every document stays, if need be
    with an empty text; a NULL text stays NULL. n_chars, if there, is set anew where lines went.
    Rows with the same doc_id and text count as one document and keep the same lines.
    """
    found = repeated_lines(docs, similarity)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), text_key().alias("text_key"))
    lines = F.when(F.col("places").isNotNull(), F.split("row.text", "\n", -1)).alias("lines")
    joined = with_document(rows, found).select("row", "places", lines)
    kept = F.expr("array_join(transform(array_except(sequence(0, size(lines) - 1), places), i -> lines[i]), '\n')")
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(kept)
    result = joined.select("row", text.alias("cleaned"))
    columns = []
    for name in docs.columns:
        column = F.col("row").getField(name)
        if name == "text":
            column = F.col("cleaned")
        elif name == "n_chars":
            changed = F.col("cleaned").eqNullSafe(F.col("row.text"))
            column = F.when(changed, column).otherwise(F.char_length("cleaned").cast(docs.schema[name].dataType))
        columns.append(column.alias(name))
    return result.select(*columns)
