"""Personal data in texts, found with built-in expressions only.

Four kinds are defined by a pattern and a check: e-mail and IP addresses,
card numbers and phone numbers.  Two broad generators propose further spans,
long codes and long numbers.  Boosted trees judge those by format and
context; thresholds calibrated on texts kept out of training select what is
added.  The trees become one SQL expression, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats ("++") never back up, so long texts cost neither time nor
# stack; the look-behinds keep a search from starting inside a failed run.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-](?:(?<=\G.)|(?<![A-Za-z0-9._%+-].))[A-Za-z0-9._%+-]*+"
             r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9].)(?<![0-9][\x20-].)(?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "code": r"[A-Za-z0-9_+/-](?<![A-Za-z0-9_+/-].)(?<=(?=[A-Za-z_+/-]{0,40}[0-9]).)[A-Za-z0-9_+/-]{11,}+",
    "number": r"[0-9](?<![0-9].)(?<![0-9][\x20.-].)(?:[\x20().-]{0,2}[0-9]){6,}+",
}
#: What stands before a credential: the word for it and a sign of assignment.
CREDENTIAL = r"""(?i)(?:token|secret|password|passwd|credential|key)["']?\s{0,3}[=:]\s{0,3}["']?$"""
_SPAN = "start int, end int, value string, before string"
_CONTEXT = 24
_PART = 128


def find(text: Column, pattern: str) -> Column:
    """Every match of a pattern with its place in code points and what stands before it."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.split(text, pattern).alias("gap"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(_CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<struct<{_SPAN.replace(' ', ':').replace(',:', ',')}>>")

    def add_part(done: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(done["at"].alias("at"), none.alias("spans")), add)
        return F.transform(F.array(own), lambda o: F.struct(
            o["at"].alias("at"), F.concat(done["parts"], F.array(o["spans"])).alias("parts")))[0]

    def in_parts(every: Column) -> Column:
        # Each step copies what its part holds so far, so long lists are gone through in parts.
        parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(_PART)),
                            lambda first: F.slice(every, first, F.lit(_PART)))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("parts")),
                           add_part, lambda done: F.flatten(done["parts"]))

    # Held in an array, the matches are searched for once.
    found = F.transform(F.array(F.filter(pairs, lambda p: p["value"].isNotNull())), in_parts)[0]
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Check digit of up to 19 digits: every second one from the right counts double."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(padded if k % 2 else doubled, k, 1).cast("int") for k in range(1, 20)), F.lit(0))
    return total % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: ~F.regexp_like(v, F.lit(r"(?<![0-9])0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")),
    "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), _passes_luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}

FEATURES = {
    "length": lambda s: F.length(s["value"]),
    "digits": lambda s: F.length(_digits(s["value"])) / F.length(s["value"]),
    "hex": lambda s: F.length(F.regexp_replace(s["value"], "[^0-9a-f]", "")) / F.length(s["value"]),
    "upper": lambda s: F.length(F.regexp_replace(s["value"], "[^A-Z]", "")) / F.length(s["value"]),
    "marks": lambda s: F.length(F.regexp_replace(s["value"], "[0-9A-Za-z]", "")),
    "turns": lambda s: F.length(F.regexp_replace(F.regexp_replace(s["value"], "[0-9]++", "0"), "[^0]", "")),
    "quoted": lambda s: F.regexp_like(s["before"], F.lit("[\"'`]$")).cast("int"),
    "assigned": lambda s: F.regexp_like(s["before"], F.lit("[=:]\\s{0,3}[\"'`]?$")).cast("int"),
    "plus": lambda s: F.regexp_like(s["before"], F.lit("[+(]$")).cast("int"),
}


def _of_kind(kind: str, found: Column, check: Callable[[Column], Column]) -> Column:
    """Those matches whose text passes the check, labelled for sorting by place and kind."""
    rank = [*PATTERNS, *GENERATORS].index(kind)
    return F.transform(F.filter(found, lambda s: check(s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def base_spans(text: Column) -> Column:
    """Checked spans of the four defined kinds, as (start, rank, end, kind) by place."""
    return F.array_sort(F.concat(*(
        _of_kind(kind, find(text, pattern), CHECKS[kind]) for kind, pattern in PATTERNS.items())))


def _overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


@dataclass
class SpanModel:
    """Boosted trees as nested tuples, their weights, and a threshold for each generator."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, span: Column) -> Column:
        """Sum of the trees' votes: above 0 is more likely personal than not."""
        def vote(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            name, limit, low, high = node
            return F.when(FEATURES[name](span) <= limit, vote(low)).otherwise(vote(high))

        return sum((vote(tree) * weight for tree, weight in zip(self.trees, self.weights)), F.lit(0.0))


def _as_tuples(node):
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (list(FEATURES)[split.featureIndex()], float(split.threshold()),
            _as_tuples(node.leftChild()), _as_tuples(node.rightChild()))


def train(docs: DataFrame, precision: float = 0.95, trees: int = 10, text: str = "text") -> SpanModel:
    """Learn which proposed spans to add.

    Labels come from what the features don't see: a span is personal if it
    overlaps a checked one or follows the word for a credential.  All texts
    are used; a quarter of them, chosen by a hash, sets each generator's
    threshold, the lowest with the wanted precision.  A generator that can't
    reach it adds nothing.  Spans that look alike are one row with a weight.
    """
    content = F.col(text)
    proposed = docs.where(content.isNotNull()).select(
        F.pmod(F.xxhash64(content, F.lit(1)), F.lit(4)).alias("part"), base_spans(content).alias("base"),
        F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), find(content, pattern).alias("spans"))
                            for kind, pattern in GENERATORS.items()))).alias("c")).select(
        "part", "base", "c.kind", F.explode("c.spans").alias("span"))
    span = F.col("span")
    personal = _overlaps(F.col("base"), span) | F.regexp_like(span["before"], F.lit(CREDENTIAL))
    rows = proposed.select("part", "kind", personal.cast("double").alias("label"),
                           *(f(span).cast("double").alias(n) for n, f in FEATURES.items()))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("spans")).checkpoint()
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    learn = rows.where("part > 0")
    if learn.select("label").distinct().count() < 2:
        return SpanModel()
    fitted = GBTClassifier(maxIter=trees, maxDepth=3, seed=1, weightCol="spans").fit(learn)
    votes = (fitted.transform(rows.where("part = 0"))
             .select("kind", "label", "spans", F.round(vector_to_array("rawPrediction")[1], 2).alias("score"))
             .groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("spans")), F.sum("spans")).orderBy(F.desc("score")).collect())
    thresholds = {}
    for kind in GENERATORS:
        right = count = 0
        for _, score, personal_here, here in (v for v in votes if v[0] == kind):
            right, count = right + personal_here, count + here
            if right >= precision * count:
                thresholds[kind] = score - 0.005
    return SpanModel([_as_tuples(t._call_java("rootNode")) for t in fitted.trees],
                     list(fitted.treeWeights), thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``, arrays of (start, rank, end, kind) by place.

    Places count code points, the end is exclusive.  ``spans`` holds the base
    spans and those the model adds, which never lie within a base span.  A null
    text is empty.  Columns of these names are replaced; all rows stay.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.drop("base_spans", "spans").withColumn("base_spans", base_spans(content))

    def chosen(threshold: float) -> Callable[[Column], Column]:
        return lambda s: (~F.exists("base_spans", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))
                          & (model.score(s) >= threshold))

    added = [_of_kind(kind, F.filter(find(content, GENERATORS[kind]), chosen(threshold)), lambda _: F.lit(True))
             for kind, threshold in model.thresholds.items()]
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", *added)))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    step = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] < a["at"], a["done"]).otherwise(
            F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                     F.lit("["), s["kind"], F.lit("]"))).alias("done")))
    return F.concat(step["done"], F.substring(text, step["at"] + 1, F.length(text)))
