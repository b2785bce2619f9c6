"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit, a linear classifier over
hashed byte trigrams tells the languages with a 1 from those with a 0.  The
language whose codeword disagrees least with the bits' margins wins; each
bit's loss is weighted by how far apart the classifier holds its two sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import BLOCK_BYTES, by_bytes, utf8

BUCKETS = 1 << 16
UNDETERMINED = "und"
_rng = np.random.default_rng(7)
_HASH = _rng.integers(0, BUCKETS, (3, 256), dtype=np.uint16)
# Case, digits, punctuation and white space say little about the language.
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_FOLD[(_FOLD < 97) | ((_FOLD > 122) & (_FOLD < 128))] = 32
_HASH = _HASH[:, _FOLD]
_ASCII_LETTER = (_FOLD >= 97) & (_FOLD <= 122)


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of hashed trigrams, with the texts they belong to and where these begin."""
    data, bounds = utf8(texts)
    for lo in range(0, max(0, len(data) - 2), BLOCK_BYTES):
        part = data[lo:lo + BLOCK_BYTES + 2]
        gram = _HASH[0][part[:-2]] ^ _HASH[1][part[1:-1]] ^ _HASH[2][part[2:]]
        first = int(np.searchsorted(bounds, lo, "right")) - 1
        last = int(np.searchsorted(bounds, lo + len(gram), "left"))
        own = np.arange(first, last)
        begin = np.maximum(bounds[first:last] - lo, 0)
        end = np.minimum(bounds[first + 1:last + 1] - 2 - lo, len(gram))
        filled = end > begin
        keep = np.zeros(len(gram) + 1, np.int8)
        keep[begin[filled]] += 1
        np.subtract.at(keep, end[filled], 1)
        gram = gram[np.cumsum(keep[:-1]) > 0]
        length = (end - begin)[filled]
        yield gram, own[filled], np.cumsum(length) - length


def codewords(count: int) -> np.ndarray:
    """A row of +1 and -1 for each language, far apart from one another.

    Up to five languages get every way to part them in two; more get the best
    of 200 random codes of 8 bits for each doubling of their number.
    """
    if count <= 5:
        splits = np.arange(1, 1 << max(0, count - 1))
        return (splits >> np.arange(count)[:, None]) % 2 * 2.0 - 1
    rng, best, distance = np.random.default_rng(count), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (count, 8 * int(np.ceil(np.log2(count)))))
        code = code[:, np.abs(code.sum(0)) < count]
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(count) * code.shape[1]
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


class LanguageModel:
    """Trained bit classifiers and the languages' codewords."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts``: how often each language has each hashed trigram."""
        self.languages = languages
        self.code = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        sides = [(share[bit > 0].mean(0), share[bit < 0].mean(0)) for bit in self.code.T]
        self.weights = [np.log(a / b).astype(np.float32) for a, b in sides]
        # Mean margin over the texts of either side: how reliable a bit is.
        gap = np.array([((a - b) * np.log(a / b)).sum() for a, b in sides])
        self.trust = gap / gap.sum() if len(gap) else gap

    def predict(self, texts: pa.Array, evidence: int = 50) -> tuple[np.ndarray, np.ndarray]:
        """Place of the best language, and its probability.

        ``evidence`` is the number of trigrams a long text counts as; they are
        far from independent of each other.
        """
        margin = np.zeros((len(texts), len(self.weights)))
        total = np.zeros(len(texts))
        for gram, text, begin in _trigrams(texts):
            if len(gram):
                total[text] += np.diff(np.append(begin, len(gram)))
                for bit, weight in enumerate(self.weights):
                    margin[text, bit] += np.add.reduceat(weight[gram], begin, dtype=np.float64)
        margin *= (evidence / (total + evidence))[:, None]
        loss = np.logaddexp(0, -margin[:, None, :] * self.code) @ self.trust
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        return chance.argmax(1), chance.max(1) / chance.sum(1)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams by language over all rows with a language and a text.

    Tasks send one sum for each language and hashed trigram, so the shuffle
    does not depend on the length of the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            names, codes = coded.dictionary.to_pylist(), np.asarray(coded.indices)
            at = 0
            for part in by_bytes(batch.column(0)):
                for gram, own, begin in _trigrams(part):
                    label = np.repeat(codes[at + own], np.diff(np.append(begin, len(gram))))
                    for code in np.unique(label):
                        found = np.bincount(gram[label == code], minlength=BUCKETS)
                        sums[names[code]] = sums.get(names[code], 0) + found
                at += len(part)
        for name, found in sums.items():
            gram = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(gram), pa.string()), pa.array(gram, pa.int32()),
                 pa.array(found[gram], pa.int64())], ["lang", "gram", "n"])

    counted = (docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
               .select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
               .mapInArrow(count, "lang string, gram int, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, counted["lang"]) if languages else [],
           counted["gram"].astype(int)] = counted["n"]
    return LanguageModel(languages, counts)


def identify_language(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.5,
                      text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and ``lang_ambiguous``.

    Texts that are null or hold no letter are ``und`` with score 0, as is
    every text if the model knows no language.  Equal chances go to the first
    language by name.  Columns of these names are replaced; all rows stay.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            langs, scores = [], []
            for part in by_bytes(batch):
                data, bounds = utf8(part)
                letters = np.concatenate(([0], np.cumsum(_ASCII_LETTER[data])))[bounds]
                lettered = np.diff(letters) > 0
                for i in np.flatnonzero(~lettered & (np.diff(bounds) > 0)):
                    lettered[i] = any(map(str.isalpha, part[int(i)].as_py()))
                best, score = (model.predict(part) if model.languages
                               else (np.zeros(len(part), int), np.zeros(len(part))))
                known = lettered & bool(model.languages)
                langs.append(names[np.where(known, best, -1)])
                scores.append(np.where(known, score, 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(langs) if langs else [], pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                fields=list(kind))

    return (docs.drop("lang_pred", "score", "lang_ambiguous")
            .withColumn("__language", predict(F.col(text)))
            .withColumns({"lang_pred": F.col("__language.lang"), "score": F.col("__language.score")})
            .withColumn("lang_ambiguous", F.col("score") < ambiguous_below).drop("__language"))
