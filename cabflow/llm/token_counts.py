"""Token counts of whole texts under a public tokenizer.

Only lengths leave the Python workers.  Arrow batches are re-cut to about
equal bytes, and texts are split at boundaries that no token can cross, so a
single long text never has to be encoded in one piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import by_bytes, utf8

_SPACE, _SPACE_MARK = 0x20, "▁"
_LONG_TEXT = 1 << 16
_BETWEEN_WORDS = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def _piece_counter(model: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Lengths under a sentencepiece model.

    If no piece holds a space behind another character, no token crosses the
    start of a run of spaces.  Texts are then cut there, and every distinct
    part of a batch is encoded once.  The cut removes one space, because the
    encoder puts one in front of whatever it is given.
    """
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    separable = (encoder.encode("a b") == encoder.encode("a") + encoder.encode("b")
                 and not any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", p) for p in pieces))
    last_space = len(encoder.encode("a ")) - len(encoder.encode("a"))

    def lengths(parts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, encoder.encode(parts, num_threads=1)), np.int64, len(parts))

    def count(texts: pa.Array) -> np.ndarray:
        if not separable:
            return lengths(texts.fill_null("").to_pylist())
        data, bounds = utf8(texts)
        cut = data == _SPACE
        # 0x81 may end a space mark written out in the text, which joins with spaces.
        cut[1:] &= (data[:-1] != _SPACE) & (data[:-1] != 0x81)
        first = bounds[:-1][bounds[:-1] < len(data)]
        cut[first] = False
        places = np.flatnonzero(cut)
        starts = np.sort(np.concatenate((bounds[:-1], places)), kind="stable")
        removed = np.searchsorted(places, starts)
        offsets = np.append(starts - removed, len(data) - len(places)).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets),
                                            pa.py_buffer(np.ascontiguousarray(data[~cut])))
        coded = parts.dictionary_encode()
        each = lengths(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        whole = np.searchsorted(places, bounds) + np.arange(len(bounds))
        # An empty part behind a cut is a text's last space.
        ends_in_space = (np.diff(bounds) > 0) & (np.diff(offsets)[whole[1:] - 1] == 0)
        total = np.concatenate(([0], np.cumsum(each)))
        return np.diff(total[whole]) + ends_in_space * last_space

    return count


def _pretokenized_counter(model: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Lengths under a ``tokenizers`` file; long texts are cut between two words."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_buffer(model)
    encoder.no_truncation()
    encoder.no_padding()

    def cut(text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > _LONG_TEXT and (m := _BETWEEN_WORDS.search(text, at + _LONG_TEXT)):
            yield text[at:m.start()]
            at = m.start()
        yield text[at:]

    def count(texts: pa.Array) -> np.ndarray:
        parts = [list(cut(t)) for t in texts.fill_null("").to_pylist()]
        coded = iter(encoder.encode_batch([p for t in parts for p in t], add_special_tokens=False))
        return np.array([sum(len(next(coded)) for _ in t) for t in parts], np.int64)

    return count


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of ``text`` (null: 0), without any added special token.

    ``model_file`` is a sentencepiece ``.model`` or a ``tokenizers`` ``.json``
    file on the submitting machine; its content travels with the job.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    make = _pretokenized_counter if model_file.endswith(".json") else _piece_counter

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = make(model)
        for texts in batches:
            counts = [counter(part) for part in by_bytes(texts, 8 << 20)]
            yield pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096,
                 text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row.

    A null text counts as empty.  Columns of these names are replaced; rows,
    repeated ones included, and all other columns stay as they are.
    """
    return (docs.withColumn("n_tokens", token_count(F.col(text), model_file))
            .withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                          "over_limit": F.col("n_tokens") > limit}))
