"""Mixing sources by temperature.

A source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are).  A limit on repeats alone gives the exponent
by a formula; with an entropy target it is found by narrowing an interval.  The
weights are realised by going through every source in shuffled blocks until its
budget of tokens is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SOURCE, _BLOCK, _TOKENS = "__mix_source", "__mix_block", "__mix_tokens"
_MAX_BROADCAST_ROWS = 500_000


def find_exponent(sources: DataFrame, max_repeats: float, min_entropy: float | None = None,
                  steps: int = 4) -> float:
    """Largest exponent whose weights are flat enough, but repeat no source too often.

    ``sources`` has a row with ``tokens`` for each source.  The entropy is
    given as a part of its maximum; where both targets can't be met, the limit
    on repeats holds.  Each step probes 32 exponents in one aggregation, so
    the number of sources is not bound by the driver's memory.
    """
    top, low, count = sources.agg(F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if not top or count < 2 or top == low:
        return 1.0
    # The largest source is read once, the smallest (top / low) ** (1 - exponent) times.
    floor = max(0.0, 1 - math.log(max(max_repeats, 1)) / math.log(top / low))
    if min_entropy is None:
        return floor
    share = F.col("tokens") / F.lit(float(top))
    lo, hi = floor, 1.0
    for _ in range(steps):
        probes = [lo + (hi - lo) * i / 32 for i in range(33)]
        sums = sources.agg(*(f for a in probes for f in (
            F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share))))).first()
        flat = [(math.log(z) - a * s / z) / math.log(count) >= min_entropy
                for a, z, s in zip(probes, sums[::2], sums[1::2])]
        if flat[-1]:
            return hi
        if not flat[0]:
            return lo
        last = max(i for i, ok in enumerate(flat) if ok)
        lo, hi = probes[last], probes[last + 1]
    return lo


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, min_entropy: float | None = None,
                budget_tokens: int | None = None, blocks: int = 256, seed: int = 0,
                source: str = "source", text: str = "text",
                tokens: Column | None = None) -> DataFrame:
    """Repeat rows so that every source takes its target share of the tokens.

    Adds ``mix_tokens``, ``mix_weight`` (the source's target share),
    ``mix_epoch`` (0 for a row's first use) and ``mix_position`` (0 to 1:
    sorted by it, any stretch of the output holds the sources by weight).
    Without ``budget_tokens`` the budget is the smallest that uses every row
    at least once; with it, the sources of little weight lose rows.

    A source is met to within one block, a part in ``blocks`` of its rows.
    Unless ``tokens`` is given, words are counted by the spaces and line ends
    between them; every row has one at least.  A null source is a source of
    its own.  Repeated rows count as often as they occur.
    """
    added = ["mix_tokens", "mix_weight", "mix_epoch", "mix_position"]
    if tokens is None:
        gaps = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c))) for c in " \n"]
        tokens = gaps[0] + gaps[1] + 1
    docs = docs.drop(*added)
    hashed = [name for name, kind in docs.dtypes if "map<" not in kind]
    dealt = docs.withColumns({
        "mix_tokens": F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long"),
        _SOURCE: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        _BLOCK: F.pmod(F.xxhash64(*hashed, F.lit(seed)), F.lit(blocks)).cast("int")})
    # Two numbers for each block; written once, as several passes read them.
    sizes = dealt.groupBy(_SOURCE, _BLOCK).agg(F.sum("mix_tokens").alias(_TOKENS)).checkpoint()
    sources = sizes.groupBy(_SOURCE).agg(F.sum(_TOKENS).alias("tokens"))
    exponent = find_exponent(sources, max_repeats, min_entropy)
    norm, least = sources.agg(F.sum(F.pow("tokens", F.lit(exponent))),
                              F.max(F.pow("tokens", F.lit(1 - exponent)))).first()
    budget = budget_tokens if budget_tokens is not None else (norm or 0) * (least or 0)
    weight = F.pow("tokens", F.lit(exponent)) / F.lit(norm or 1.0)
    targets = sources.select(_SOURCE, "tokens", weight.alias("mix_weight"),
                             (weight * F.lit(float(budget))).alias("target"))
    order = Window.partitionBy(_SOURCE).orderBy("mix_epoch", F.xxhash64(
        F.lit(seed), _SOURCE, "mix_epoch", _BLOCK), _BLOCK)
    before = F.sum(_TOKENS).over(order) - F.col(_TOKENS)
    # A block is used if at least half of it fits; the first epoch's last block
    # may differ from a full pass by rounding only.
    plan = (sizes.join(targets, _SOURCE)
            .withColumn("mix_epoch", F.explode(F.sequence(
                F.lit(0), F.ceil(F.col("target") / F.col("tokens") - 1e-9).cast("int") - 1)))
            .withColumn("before", before)
            .where(F.col("before") + F.col(_TOKENS) / 2 <= F.col("target") * (1 + 1e-9))
            .select(_SOURCE, _BLOCK, "mix_weight", "mix_epoch",
                    (F.col("before") / F.col("target")).alias("mix_position")).checkpoint())
    if plan.count() <= _MAX_BROADCAST_ROWS:
        plan = F.broadcast(plan)
    return dealt.join(plan, [_SOURCE, _BLOCK]).drop(_SOURCE, _BLOCK)
