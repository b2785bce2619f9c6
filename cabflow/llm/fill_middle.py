"""Fill-in-the-middle examples.

A text is cut into prefix, middle and suffix at code points, but moved as
bytes.  To convert between the two, only the characters of several bytes are
recorded: between them, positions follow by addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import by_bytes, utf8

#: Marks in front of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")


class WideCharacters:
    """Where the characters of several bytes stand in UTF-8 data, and how many bytes they add."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        first = data[self.at_byte]
        self.excess = np.concatenate(([0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0), dtype=np.int64)))
        self.at_character = self.at_byte - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before these bytes, each the first of a character."""
        return places - self.excess[np.searchsorted(self.at_byte, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before these characters."""
        return places + self.excess[np.searchsorted(self.at_character, places)]


def _rearranged(texts: pa.Array, draws: np.ndarray, share: int, suffix_first: int,
                markers: list[bytes]) -> pa.StructArray:
    """Examples of a column; ``draws`` has four random numbers for each text."""
    data, bounds = utf8(texts)
    wide = WideCharacters(data)
    begin = wide.to_characters(bounds)
    count = np.diff(begin)
    cuts = np.sort(draws[:2] % (count + 1), axis=0)
    lo, hi = wide.to_bytes(begin[:-1] + cuts)
    raw, (p, s, m) = data.tobytes(), markers
    forms, output = [], []
    for at, (a, b, c, d) in enumerate(zip(bounds[:-1].tolist(), lo.tolist(), hi.tolist(), bounds[1:].tolist())):
        if a == d or draws[2, at] % 100 >= share or any(raw.find(mark, a, d) >= 0 for mark in markers):
            forms.append("plain")
            output.append(raw[a:d])
        elif draws[3, at] % 100 < suffix_first:
            forms.append("spm")
            output.append(b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c])))
        else:
            forms.append("psm")
            output.append(b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c])))
    plain = np.array([f == "plain" for f in forms], bool)
    return pa.StructArray.from_arrays(
        [pa.array(count), pa.array(forms, pa.string()), pa.array(cuts[0], mask=plain),
         pa.array(cuts[1] - cuts[0], mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20,
                   markers: tuple[str, str, str] = MARKERS, text: str = "text",
                   row_id: str = "doc_id") -> DataFrame:
    """Add ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    Of the texts, ``share`` % are rearranged: as prefix, suffix, middle
    (``psm``), or ``suffix_first`` % of these as suffix, prefix, middle
    (``spm``).  The others stay ``plain``, as do empty texts and those that
    hold a marker; null is an empty text.  Seed and id decide form and cuts, so
    rows that repeat an id and text get the same output, and all rows without
    an id the same draws.  Columns of these names are replaced; others stay.
    """
    if any(a[0] in b[1:] for a in markers for b in markers) or len(set(markers)) < 3:
        raise ValueError("markers must differ, and their first characters must not occur later in a marker")
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    marks = [m.encode() for m in markers]

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def build(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            numbers, at, parts = np.stack([d.to_numpy(zero_copy_only=False) for d in draws]), 0, []
            for part in by_bytes(texts):
                parts.append(_rearranged(part, numbers[:, at:at + len(part)], share, suffix_first, marks))
                at += len(part)
            yield pa.concat_arrays(parts) if parts else _rearranged(texts, numbers, share, suffix_first, marks)

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(row_id).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    return (docs.withColumn("__built", build(F.col(text), *numbers)).drop(*names)
            .withColumns({n: F.col("__built")[n] for n in names}).drop("__built"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    part = F.split(output, "|".join(rf"\Q{m}\E" for m in markers))
    prefix, suffix = F.when(form == "psm", part[1]).otherwise(part[2]), F.when(form == "psm", part[2]).otherwise(part[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, part[3], suffix))
