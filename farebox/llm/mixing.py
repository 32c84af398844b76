"""Temperature mixing: how often each document of each source is read in training.

Sources get weights in proportion to their token share to the power of an
exponent between 0 (all alike) and 1 (as they are).  All expressions are
built-in functions; only per-source totals take part in the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import keep

#: Blocks into which each source is dealt; a budget is met to within about half a block.
BLOCKS = 256
#: Exponents tried side by side in a round of the search, and the rounds.
SECTIONS, ROUNDS = 32, 4


def find_exponent(sources: DataFrame, entropy_share: float, max_repeats: float) -> float:
    """The smallest exponent from 0 to 1 that meets both limits, by bisection in many sections at once.

    ``sources`` has a row of ``tokens`` per source.  The mix's entropy may be
    at most ``entropy_share`` of that of equal weights, and no source may be
    read more than ``max_repeats`` times while the largest is read once.
    Both fall as the exponent rises; if even 1 misses the entropy, it is 1.
    """
    total, largest, count = sources.agg(F.sum("tokens"), F.max("tokens"), F.count("*")).first()
    if not count:
        return 1.0
    shares = sources.select(
        F.log(F.col("tokens") / F.lit(total)).alias("log_share"), F.log(F.lit(largest) / F.col("tokens")).alias("gap")
    )
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        steps = [low + (high - low) * k / SECTIONS for k in range(SECTIONS)]
        power = F.exp(F.col("exponent") * F.col("log_share"))
        tried = shares.withColumn("exponent", F.explode(F.lit(steps))).groupBy("exponent").agg(
            F.sum(power).alias("z"), F.sum(power * F.col("log_share")).alias("s"), F.max("gap").alias("gap")
        )
        entropy = F.log("z") - F.col("exponent") * F.col("s") / F.col("z")
        meets = (entropy <= entropy_share * F.log(F.lit(count)) + 1e-12) & (
            (1 - F.col("exponent")) * F.col("gap") <= F.log(F.lit(float(max_repeats))) + 1e-12
        )
        first = tried.where(meets).agg(F.min("exponent")).first()[0]
        width = (high - low) / SECTIONS
        high = high if first is None else first
        low = max(low, high - width)
    return high


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    entropy_share: float = 0.9,
    max_repeats: float = 4.0,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``documents``, each as often as the mix reads it, with ``pass``, ``block_order`` and ``weight``.

    ``budget`` is the tokens (words) to read in all.  Without it, it is the
    smallest that reads every document at least once.  Each source is dealt
    by hash into blocks, which are read in a new random order in every pass;
    the last pass ends with the block at which the source's part of the
    budget is reached.  Reading order is ``pass, block_order``.

    Null sources form a source of their own.  A source without words counts
    as one of one word; a null text has none.  Rows with equal ids share a
    block and stay apart.  An empty table gives no rows.
    """
    documents = documents.drop("pass", "block_order", "weight", "_block")
    dealt = documents.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int"))
    words = F.coalesce(F.size(F.array_remove(F.split("text", "[ \\t-\\r]+"), "")), F.lit(0))
    blocks = keep(dealt.select(F.col(source).alias("_source"), "_block", words.alias("words")).groupBy("_source", "_block").agg(
        F.sum("words").alias("words")
    ))
    sources = blocks.groupBy("_source").agg(F.greatest(F.sum("words"), F.lit(1)).alias("tokens"))
    exponent = find_exponent(sources, entropy_share, max_repeats)

    scaled = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    z, needed = sources.agg(F.sum(scaled), F.max(F.col("tokens") / scaled)).first()
    per_weight = needed if budget is None else budget / (z or 1.0)
    quotas = sources.select(
        F.col("_source").alias("_name"), "tokens", (scaled / F.lit(z)).alias("weight"), (F.lit(per_weight) * scaled).alias("quota")
    )
    passes = quotas.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("tokens") - 1e-9).cast("int") - 1)))
    ordered = passes.join(blocks, F.col("_name").eqNullSafe(F.col("_source"))).withColumn(
        "_random", F.xxhash64("_source", "pass", "_block", F.lit(seed))
    )
    running = "partition by _source, pass order by _random, _block"
    schedule = ordered.select(
        "_name", F.col("_block").alias("_part"), "pass", "weight", "tokens", "quota", "words",
        F.expr(f"row_number() over ({running})").alias("block_order"),
        F.expr(f"sum(words) over ({running})").alias("read"),
    ).where(F.col("pass") * F.col("tokens") + F.col("read") - F.col("words") / 2 <= F.col("quota") * (1 + 1e-9))
    return dealt.join(
        schedule, dealt[source].eqNullSafe(schedule["_name"]) & (dealt["_block"] == schedule["_part"])
    ).select(*(dealt[c] for c in documents.columns), "pass", "block_order", "weight")
