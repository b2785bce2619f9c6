"""Short licence notices in texts, found up to a few typing errors.

A notice that may hold k errors is split into k + 1 pieces, one of which must
occur unchanged.  Where a piece occurs, the text around it is matched against
the whole notice with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.fill_middle import WideCharacters
from cabflow.llm.words import ALPHANUMERIC, by_bytes, find_words, joined, utf8

#: Notices in lower case, without punctuation, and the licence that each names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
}
#: Characters of a notice for each error that it may hold.
CHARACTERS_PER_ERROR = 16
_NUMBER = regex.compile(r"\d+")


class Notice:
    """A notice with its pieces and the pattern that verifies it."""

    def __init__(self, phrase: str, label: str):
        self.phrase, self.label = phrase, label
        self.errors = len(phrase) // CHARACTERS_PER_ERROR
        cuts = [len(phrase) * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.pieces = [(lo, phrase[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rf"(?b)(?<![^ \n])(?:{regex.escape(phrase)}){{e<={self.errors}}}(?![^ \n])")
        self.numbers = _NUMBER.findall(phrase)

    def search(self, text: str) -> dict[int, tuple[int, int]]:
        """Start of each place in a text of joined words, with its end and errors."""
        exact, close = {}, {}
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                start = at - offset
                if start not in exact:
                    # Whole words around the place, errors included; no match leads into another text.
                    lo = max(text.rfind(" ", 0, max(0, start - self.errors)), text.rfind("\n", 0, at)) + 1
                    hi = text.find(" ", start + len(self.phrase) + self.errors)
                    line = text.find("\n", at)
                    hi = min(x for x in (hi, line, len(text)) if x >= 0)
                    found = self.pattern.match(text, start, hi) if start >= lo else None
                    if not found or sum(found.fuzzy_counts):
                        found = self.pattern.search(text, lo, hi) if self.errors else None
                    if found and _NUMBER.findall(found.group()) == self.numbers:
                        errors = sum(found.fuzzy_counts)
                        (close if errors else exact)[found.start()] = found.end(), errors
                at = text.find(piece, at + 1)
        for start, (end, errors) in sorted(close.items(), key=lambda c: (c[1][1], c[0])):
            if not any(s < end and start < e for s, (e, _) in exact.items()):
                exact[start] = end, errors
        return exact


def _found(texts: pa.Array, notices: list[Notice]) -> tuple[np.ndarray, pa.ListArray]:
    """Word counts of a column, and the notices in each text by place."""
    words = find_words(texts, ALPHANUMERIC)
    data, bounds = utf8(texts)
    count = np.diff(words.offsets)
    text, begin = joined(data, words)
    text[np.append(begin[1:], len(text))[words.offsets[1:][count > 0] - 1] - 1] = ord("\n")
    whole = text.tobytes().decode(errors="replace")
    places = sorted((start, end, errors, notice.phrase, notice.label) for notice in notices
                    for start, (end, errors) in notice.search(whole).items())
    start, end, errors = (np.array([p[k] for p in places], np.int64) for k in range(3))
    inside, outside = WideCharacters(text), WideCharacters(data)
    first = np.searchsorted(begin, inside.to_bytes(start))
    last = np.searchsorted(begin, inside.to_bytes(end)) - 1
    owner = np.searchsorted(words.offsets, first, "right") - 1
    before = outside.to_characters(bounds)[owner]
    rows = pa.StructArray.from_arrays(
        [pa.array([p[4] for p in places], pa.string()), pa.array([p[3] for p in places], pa.string()),
         pa.array(first - words.offsets[owner]), pa.array(outside.to_characters(words.starts[first]) - before),
         pa.array(outside.to_characters(words.ends[last]) - before), pa.array(errors)],
        ["label", "phrase", "word", "start", "end", "errors"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    return count, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``notices`` to every row.

    ``notices`` lists, by place, each notice found: its label and phrase, the
    number of its first word (from 0), start and end in code points, and how
    many characters were changed, added or missing.  One error is allowed for
    every 16 characters of a notice, but none in its numbers.  Where two
    spellings of one notice overlap, the closest counts.

    ``notices`` maps phrases of lower-case words to labels.  Words are runs of
    ASCII letters, digits and non-ASCII characters; a null text has none.
    Rows and other columns stay; columns of these names are replaced.
    """
    patterns = [Notice(*n) for n in notices.items()]

    @F.arrow_udf("n_words long, notices array<struct<label string, phrase string, word long, start long, "
                 "end long, errors long>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, found = zip(*(_found(part, patterns) for part in by_bytes(batch))) if len(batch) else (
                [np.zeros(0, np.int64)], [_found(batch, patterns)[1]])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.concat_arrays(found)],
                                             ["n_words", "notices"])

    names = ["n_words", "notices"]
    return (docs.withColumn("__found", search(F.col(text))).drop(*names)
            .withColumns({n: F.col("__found")[n] for n in names}).drop("__found"))
