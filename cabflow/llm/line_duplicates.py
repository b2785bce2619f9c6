"""Lines that repeat across documents, up to a few edits.

Equal lines are found by their hash.  Longer lines may differ by a number of
edits that grows with their length.  A line that may differ by ``k`` edits is
split into ``k + 1`` segments, one of which every such neighbour still holds,
moved by a few characters at most.  Lines look each other's segments up by a
substring of each, and what meets is verified by its edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.buckets import bounded, cells_of, join_up, link_cells
from cabflow.llm.components import connected_components
from cabflow.llm.words import BLOCK_BYTES, by_bytes, mix, power_tables

CELL_CHARACTERS = 4_000_000
# Characters of long lines whose look-ups meet in one group.
PART_CHARACTERS = 1 << 22
# Marks for the keys of wanted lines; with very many keys more lines pass that are not wanted.
MOST_MARKS = 1 << 26


def allowed_edits(length: np.ndarray, least: int) -> np.ndarray:
    """Edits by which a line may differ from a longer one: a word in a line of 100 characters."""
    return np.maximum(least, np.minimum(length // 20, np.sqrt(length).astype(np.int64) // 2))


def _common_start(a: str, b: str) -> int:
    """How many characters two strings begin with alike."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: str, b: str, edits: int) -> bool:
    """Whether two lines are at most ``edits`` insertions, deletions or changes apart.

    The distance table is worked out column by column, for the
    ``2 * edits + 1`` rows around the diagonal only.  They are the bits of a
    few numbers, which say where the distance rises or falls from one cell to
    the next.  Time grows with the length of the lines, whatever they hold.
    """
    goal = len(a) - len(b)
    if abs(goal) > edits:
        return False
    same = _common_start(a, b)
    a, b = a[same:], b[same:]
    same = _common_start(a[::-1], b[::-1])
    a, b = a[:len(a) - same], b[:len(b) - same]
    if not a or not b:
        return True
    band = (1 << 2 * edits + 1) - 1
    rises, falls = band >> edits << edits, 0  # down the column before
    end = 1 << edits + goal  # the diagonal that leads to the last cell
    distance = abs(goal)
    # Rows of the band that hold a character, and the column for which that was noted.
    places: dict[str, tuple[int, int]] = {}
    for row, character in enumerate(a[:edits]):
        places[character] = places.get(character, (0, 0))[0] | 1 << edits + row, 0
    for column, character in enumerate(b):
        if column + edits < len(a):
            held, noted = places.get(a[column + edits], (0, column))
            places[a[column + edits]] = held >> column - noted | 1 << 2 * edits, column
        held, noted = places.get(character, (0, column))
        equal = held >> column - noted
        level = (((equal & rises) + rises) ^ rises) | equal | falls  # no more than one row up and a column back
        if not level & end and column >= -goal:
            distance += 1
            if distance > edits:
                return False
        up, down = falls | ~(level | rises) & band, level & rises  # from the column before
        level = (level & band) >> 1
        rises, falls = down | ~(level | up) & band, level & up
    return True


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:, :-size], values[:, size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:, :values.shape[1] - rest], values[:, rest:])


def _bands(stretch, start: np.ndarray, length: np.ndarray, least: int,
           min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Line numbers and what to look them up by; lines within the allowed edits share an entry.

    Of ``k + 1`` segments one is untouched and has as many edits before it as
    segments.  So segment ``i`` has moved by ``i`` characters at most, and by
    ``k - i`` if counted from the line's end; the smaller of both is allowed
    for.  Wherever it went, its substring of the least hash went along, so only
    that one is looked up; neighbouring places mostly have it in common.
    """
    own = allowed_edits(length, least)
    # The edits allowed are those of the shorter line.
    shorter = allowed_edits(np.maximum(length - own, min_length), least)
    for edits in np.unique(np.concatenate((own, shorter))).tolist():
        shortest = max(min_length, 20 * edits, 4 * edits * edits) if edits > least else min_length
        segment = shortest // (edits + 1)
        size = max(min(segment, 12), segment // 2)
        width = segment - size + 1  # substrings in a segment
        number = np.arange(edits + 1)
        moves = np.minimum(number, edits - number)
        late = number > edits - number
        count = 2 * moves + width  # substrings in all places of a segment
        first = np.cumsum(count) - count
        of = np.repeat(number, count)
        place = np.arange(len(of)) - first[of]
        offset = place - moves[of] + np.where(late, number - edits - 1, number)[of] * segment
        window = np.flatnonzero(place <= 2 * moves[of])
        salt = mix((of[window] * 65536 + edits).astype(np.uint64))
        chosen = np.flatnonzero((own == edits) | (shorter == edits))
        step = max(1, 1_000_000 // len(of))
        for lo in range(0, len(chosen), step):
            line = chosen[lo:lo + step]
            at = start[line, None] + offset + length[line, None] * late[of]
            lowest = _least(stretch(at, at + size), width)[:, window]
            new = np.tile(place[window] == 0, (len(line), 1))
            new[:, 1:] |= lowest[:, 1:] != lowest[:, :-1]
            yield np.repeat(line, new.sum(1)), mix((lowest + salt)[new])


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of a column, start and end of each line, and the text it belongs to."""
    parts = [np.frombuffer(((t or "") + "\n").encode("utf-32-le"), np.uint32) for t in texts.to_pylist()]
    codes = np.concatenate(parts)
    end = np.flatnonzero(codes == 10)
    start = np.append(0, end[:-1] + 1)
    return codes, start, end, np.searchsorted(np.cumsum([len(p) for p in parts]), end, "right")


def _hashes(codes: np.ndarray):
    """A function that hashes any stretches of the codes."""
    power, inverse = power_tables(len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * power[:len(codes)], out=total[1:])
    return lambda start, end: mix((total[end] - total[start]) * inverse[start])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, key and length of every line that is not empty."""
    for batch in batches:
        at = 0
        for part in by_bytes(batch.column("text"), BLOCK_BYTES // 2):
            codes, start, end, text = _lines(part)
            number = np.arange(len(text)) - np.searchsorted(text, text)
            filled = end > start
            start, end, text, number = start[filled], end[filled], text[filled], number[filled]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(at + text)) for c in ("id", "row")), pa.array(number, pa.int32()),
                 pa.array(_hashes(codes)(start, end).view(np.int64)), pa.array(end - start, pa.int64())],
                ["id", "row", "line", "key", "n"])
            at += len(part)


def _look_ups(edits: int, min_length: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What to look every line of some length up by; equal lines nearby count once.

        A row holds all entries of a batch that belong to the same part: 32
        bits to look up and the line's key.  Entries are by far the most that
        is shuffled, and so they take little room.
        """
        for batch in batches:
            found = []
            for texts in by_bytes(batch.column("text"), BLOCK_BYTES // 2):
                codes, start, end, _ = _lines(texts)
                stretch = _hashes(codes)
                long = end - start >= min_length
                start, end = start[long], end[long]
                key, first = np.unique(stretch(start, end), return_index=True)
                found += [(bands, key[line]) for line, bands in
                          _bands(stretch, start[first], (end - start)[first], edits, min_length)]
            if found:
                bands, keys = map(np.concatenate, zip(*found))
                part = ((bands >> np.uint64(32)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
                order = np.argsort(part, kind="stable")
                bands, keys = bands[order].astype(np.uint32), keys[order]
                number, at = np.unique(part[order], return_index=True)
                cuts = [*zip(at.tolist(), [*at[1:].tolist(), len(part)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number.astype(np.int32)), *(pa.array([values[lo:hi].tobytes() for lo, hi in cuts], pa.binary())
                                                          for values in (bands, keys))], ["part", "bands", "keys"])

    return run


def _meetings(part: pa.Table) -> pa.Table:
    """Entries of a part that different lines have in common."""
    bands = np.frombuffer(b"".join(part["bands"].to_pylist()), np.uint32)
    keys = np.frombuffer(b"".join(part["keys"].to_pylist()), np.int64)
    order = np.argsort(bands)
    same = np.diff(bands[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((keys[order], bands[order]))]
    bands, keys = bands[order], keys[order]
    other = np.diff(keys) != 0
    same = np.diff(bands) == 0
    new = np.append(True, other | ~same)[:len(keys)]
    bands, keys = bands[new], keys[new]
    same = np.diff(bands) == 0
    met = (np.append(same, False) | np.append(False, same))[:len(keys)]
    band = bands[met].astype(np.int64) | part["part"][0].as_py() << 32
    return pa.table({"band": band, "key": keys[met]})


def _marks(keys: DataFrame) -> np.ndarray:
    """Bits that are set for all the keys, and for few others."""
    size = min(MOST_MARKS, 1 << (16 * keys.count() + 8).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(size, bool)
        for batch in batches:
            marked[batch.column("key").to_numpy() & size - 1] = True
        yield pa.record_batch({"marks": [np.packbits(marked, bitorder="little").tobytes()]})

    return keys.mapInArrow(run, "marks binary").rdd.map(
        lambda r: np.frombuffer(r.marks, np.uint8)).treeAggregate(
            np.zeros(size // 8, np.uint8), np.bitwise_or, np.bitwise_or)


def _contents(marks: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Key and text of every line whose key is marked; equal lines nearby count once."""
        bits = marks.value
        for batch in batches:
            for texts in by_bytes(batch.column("text"), BLOCK_BYTES // 2):
                codes, start, end, _ = _lines(texts)
                key = _hashes(codes)(start, end).view(np.int64)
                place = key & 8 * len(bits) - 1
                marked = np.flatnonzero((bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool) & (end > start))
                key, first = np.unique(key[marked], return_index=True)
                content = [codes[lo:hi].tobytes().decode("utf-32-le")
                           for lo, hi in zip(start[marked[first]].tolist(), end[marked[first]].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(content, pa.string())], ["key", "content"])

    return run


def _link(least: int):
    def link(table: pa.Table) -> list[tuple[int, int]]:
        lines = table["content"].to_pylist()
        # Lines that meet in several cells are compared in the first of them.
        before = [set(cells) for cells in table["before"].to_pylist()]
        length = np.array([len(t) for t in lines])
        if len(lines) == 2:  # as in most cells
            near = before[0].isdisjoint(before[1]) and within(*lines, int(allowed_edits(length.min(), least)))
            return [(0, 1)] if near else []
        # An edit removes one character at most, and adds one at most.
        bags = np.stack([np.bincount(np.frombuffer(t.encode("utf-32-le"), np.uint32) & 63, minlength=64)
                         for t in lines]).astype(np.int32)

        def compare(x: int, others: np.ndarray) -> np.ndarray:
            edits = allowed_edits(np.minimum(length[x], length[others]), least)
            near = np.abs(length[others] - length[x]) <= edits
            others, edits = others[near], edits[near]
            more = bags[others] - bags[x]
            near = np.maximum(np.maximum(more, 0).sum(1), np.maximum(-more, 0).sum(1)) <= edits
            return np.array([y for y, most in zip(others[near].tolist(), edits[near].tolist())
                             if before[x].isdisjoint(before[y]) and within(lines[x], lines[y], most)], np.int64)

        return join_up(len(lines), compare)

    return link


def find_duplicate_lines(docs: DataFrame, edits: int = 1, min_length: int = 20, text: str = "text",
                         row_id: str = "doc_id") -> DataFrame:
    """The id of every document, ``n_lines`` and ``repeated_lines``.

    ``repeated_lines`` are the numbers (from 0) of lines that equal an earlier
    line of the corpus or lead to it by steps of a few edits: ``edits`` at
    least, and more the longer the lines are (see ``allowed_edits``).  Of each
    group the first line stays, by document id (null last) and place.  Lines of
    fewer than ``min_length`` characters repeat only lines that equal them, and
    empty lines none.
    There is one row for each row of ``docs``; a null text has no line.  Rows
    that repeat both id and text count as one and get the same result.
    """
    if min_length <= 2 * edits:
        raise ValueError("lines must be longer than twice the number of edits")
    docs = docs.select(F.col(row_id).alias("id"), F.xxhash64(row_id, text).alias("row"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    texts = docs.where(F.col("text").isNotNull())
    lines = texts.mapInArrow(_keys, f"id {kind}, row long, line int, key long, n long").checkpoint()
    size = lines.where(F.col("n") >= min_length).agg(F.sum("n")).first()[0] or 0
    look_ups = texts.select("text").mapInArrow(_look_ups(edits, min_length, math.ceil(size / PART_CHARACTERS) or 1),
                                               "part int, bands binary, keys binary")
    met = look_ups.groupBy("part").applyInArrow(_meetings, "band long, key long").checkpoint()
    wanted = (lines.join(bounded(met.select("key").distinct().checkpoint()), "key", "left_semi")
              .groupBy("key").agg(F.first("n").alias("n")))
    records = met.groupBy("key").agg(F.collect_set("band").alias("bands")).join(wanted, "key").checkpoint()
    cells = cells_of(records, CELL_CHARACTERS)
    compared = cells.groupBy("key").agg(F.collect_set("cell").alias("cells")).checkpoint()
    # Marks keep most other lines out of the shuffle; the join is exact.
    marks = docs.sparkSession.sparkContext.broadcast(_marks(compared.select("key")))
    content = (texts.select("text").mapInArrow(_contents(marks), "key long, content string")
               .dropDuplicates(["key"]).join(compared, "key"))
    to_compare = cells.join(content, "key").select(
        "key", "cell", "content", F.filter("cells", lambda c: c < F.col("cell")).alias("before"))
    joined = bounded(connected_components(link_cells(to_compare, _link(edits))))
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "line")
    lines = lines.join(joined, F.col("key") == F.col("node"), "left").select(
        "row", "line", F.coalesce("root", "key").alias("root"), place.alias("place"))
    groups = bounded(lines.groupBy("root").agg(F.min("place").alias("stays"), F.max("place").alias("last"))
                     .where("stays <> last").select("root", "stays").checkpoint())
    repeated = (lines.join(groups, "root").where("place <> stays")
                .groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("repeated_lines")).checkpoint())
    count = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1, F.lit(0))
    return (docs.select("id", "row", count.cast("long").alias("n_lines")).join(bounded(repeated), "row", "left")
            .select(F.col("id").alias(row_id), "n_lines",
                    F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines")))


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i)), "\n")
