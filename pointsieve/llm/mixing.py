"""Training mixtures: how often each source is read, and in what order."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.llm.stored import stored

#: Blocks that each source is cut into; an epoch reads them in an order of its own. A power of two.
BLOCKS = 1024
#: Exponents tried in one pass over the sources, and passes.
TRIED, PASSES = 15, 5
#: From this exponent on, only the largest sources are left.
STEEPEST = 4096.0


class Mix(NamedTuple):
    """What an exponent gives: the sum of all weights before they are normalised, entropy and most repetitions."""

    exponent: float
    total: float
    entropy: float
    repeats: float


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weight(exponent: float) -> Column:
    """A source's weight before it is normalised: its `size` against the largest source, to the power of the exponent."""
    return F.exp(F.log("size") * exponent)


def evaluate(sources: DataFrame, exponents: list[float], budget: float) -> list[Mix]:
    """Sums over all sources (columns `size` and `tokens`) for several exponents at once."""
    aggregates = []
    for x in exponents:
        aggregates += [F.sum(weight(x)), F.sum(weight(x) * F.log("size")) * x, F.max(weight(x) / F.col("tokens"))]
    sums = sources.agg(*aggregates).first()
    return [Mix(x, z, math.log(z) - xlog / z, budget * most / z)
            for x, z, xlog, most in zip(exponents, sums[::3], sums[1::3], sums[2::3])]


def least_exponent(sources: DataFrame, budget: float, high: float, fits) -> Mix:
    """The smallest exponent up to `high` that fits, if all beyond it fit as well; its interval is cut until it is found."""
    low, best = 0.0, None
    for _ in range(PASSES):
        tried = evaluate(sources, [low + (high - low) * i / TRIED for i in range(TRIED + 1)], budget)
        at = next((i for i, m in enumerate(tried) if fits(m)), TRIED)
        best, low, high = tried[at], tried[max(at - 1, 0)].exponent, tried[at].exponent
        if at == 0:
            break
    return best


def find_exponent(sources: DataFrame, budget: float, repeats: float | None, entropy: float | None) -> Mix:
    """The flattest mixture within the limits; ValueError if there is none.

    Exponent 0 gives every source the same weight, 1 its own share, and larger
    ones favour the large sources more and more. Entropy falls all the way.
    Repetitions fall up to 1, where every source is read equally often, and
    grow beyond. So the smallest exponents that meet each limit are looked
    for, and the larger of the two must meet both.
    """
    slack = 1e-9
    few = lambda m: repeats is None or m.repeats <= repeats * (1 + slack)
    low = lambda m: entropy is None or m.entropy <= entropy + slack
    found = [least_exponent(sources, budget, 1.0, few)]
    if entropy is not None:
        steps = evaluate(sources, [2.0**i for i in range(int(math.log2(STEEPEST)) + 1)], budget)
        high = next((m.exponent for m in steps if low(m)), STEEPEST)
        found.append(least_exponent(sources, budget, high, low))
    best = max(found)
    if not (few(best) and low(best)):
        raise ValueError(f"no mixture of these sources stays within {repeats} readings and an entropy of {entropy}: "
                         f"the nearest has {best.repeats:.3g} readings and an entropy of {best.entropy:.3g}")
    return best


def mix_sources(docs: DataFrame, *, repeats: float | None = None, entropy: float | None = None, budget: int | None = None,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source", tokens: Column | None = None) -> DataFrame:
    """The rows to train on, once for each time they are read, with `mix_place`, `mix_epoch` and `mix_tokens`.

    A source's weight is its share of all tokens to the power of an exponent,
    which is the smallest one within `repeats` (readings of any source) and
    `entropy` (natural log); with neither, every source weighs the same. If no
    exponent meets the limits, ValueError says what the nearest one gives. Each
    source is read until its part of the `budget` is met (default: the tokens
    there are): whole epochs, then the beginning of one more. A source never
    exceeds its part, and misses it by less than the document that no longer fits.

    Sorting by `mix_place` gives the training order. It runs from 0 to 1 through
    each source's whole part at once, so the weights hold in every stretch of the
    order. An epoch reads the source's blocks in a new order, and the documents
    of a block too.

    `tokens` gives a row's length (default: words of `text`). A null source is
    a source of its own; a document without tokens costs nothing. All columns
    of `docs` are kept, except that the three columns above replace any of
    those names. An empty table, or one without tokens, gives no rows.
    """
    length = F.coalesce(tokens if tokens is not None else word_count(F.col("text")), F.lit(0)).cast("long")
    key = F.concat_ws(":", F.col(source_col).isNull().cast("string"), F.col(source_col).cast("string"))
    kept = [c for c in docs.columns if c not in ("mix_place", "mix_epoch", "mix_tokens")]
    needed = [key.alias("source"), F.col(id_col).cast("string").alias("id"), length.alias("tokens")]
    slim = stored(docs.select(*needed), "lengths")
    sizes = stored(slim.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "sources")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), *needed)
    total, largest = sizes.agg(F.sum("tokens"), F.max("tokens")).first()
    if not total:
        return rows.limit(0).select("doc.*", F.lit(0.0).alias("mix_place"), F.lit(0).alias("mix_epoch"), F.col("tokens").alias("mix_tokens"))
    sources = sizes.withColumn("size", F.col("tokens") / F.lit(largest))
    budget = total if budget is None else budget
    mix = find_exponent(sources, budget, repeats, entropy)
    sources = sources.withColumn("part", F.floor(F.lit(float(budget)) * weight(mix.exponent) / F.lit(mix.total) + 1e-6))
    plan = sources.select("source", (F.col("part") / F.col("tokens")).alias("epochs"), F.floor(F.col("part") / F.col("tokens")).cast("int").alias("full"),
                          (F.col("part") % F.col("tokens")).alias("rest"))

    def turn(epoch: Column) -> Column:
        """When the row's block is read: a permutation of the blocks for each source and epoch."""
        block = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(BLOCKS))
        mixed = [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "source", epoch), F.lit(BLOCKS)) for i in range(3)]
        return F.pmod(block.bitwiseXOR(mixed[0]) * (mixed[1].bitwiseOR(F.lit(1))) + mixed[2], F.lit(BLOCKS))

    place = lambda epoch: F.xxhash64(epoch, "id", F.lit(seed))
    last = slim.join(plan, "source").withColumns({"turn": turn(F.col("full")), "place": place(F.col("full"))})
    by_turn = Window.partitionBy("source").orderBy("turn")
    blocks = last.groupBy("source", "turn", "rest").agg(F.sum("tokens").alias("size"))
    blocks = blocks.withColumn("upto", F.sum("size").over(by_turn)).where(F.col("upto") > F.col("rest"))
    cut = blocks.groupBy("source").agg(F.min_by(F.struct("turn", (F.col("rest") - F.col("upto") + F.col("size")).alias("left")), "turn").alias("cut"))
    cut = cut.select("source", "cut.*")
    inside = last.join(cut, ["source", "turn"]).groupBy("source", "turn", "left", "place").agg(F.sum("tokens").alias("size"))
    by_place = Window.partitionBy("source").orderBy("place")
    inside = inside.withColumn("upto", F.sum("size").over(by_place)).where(F.col("upto") > F.col("left"))
    ends = inside.groupBy("source", "turn").agg(F.min("place").alias("end")).withColumnRenamed("turn", "stop")
    plan = stored(plan.join(ends, "source", "left"), "plan")

    rows = rows.join(plan, "source").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("full"))))
    rows = rows.withColumns({"turn": turn(F.col("epoch")), "place": place(F.col("epoch"))})
    before = (F.col("turn") < F.col("stop")) | ((F.col("turn") == F.col("stop")) & (F.col("place") < F.col("end")))
    rows = rows.where((F.col("epoch") < F.col("full")) | before)
    within = (F.col("turn") + F.col("place") / 2.0**64 + 0.5) / BLOCKS
    part_read = (F.col("epoch") + within) / F.greatest("epochs", F.lit(1e-9))
    return rows.select("doc.*", F.least(part_read, F.lit(1.0)).alias("mix_place"), F.col("epoch").alias("mix_epoch"),
                       F.col("tokens").alias("mix_tokens"))
