"""Document fingerprints by consistent weighted sampling.

A text is a bag of words; the weight of a word is how often it occurs.  For
every sample number and word, hashes supply two gamma variates and a uniform
one, from which the improved consistent weighted sampling of Ioffe (2010)
derives a rank and a quantised weight.  The word of lowest rank is the sample.
Two texts take the same sample with a probability equal to the generalised
Jaccard similarity of their weights (sum of minima over sum of maxima), so the
share of equal samples estimates that similarity; its standard error is at
most ``0.5 / sqrt(samples)``.

The three variates are made from three independent exponential ones ``x``,
``z`` and ``e``.  With ``f = ln(1 + z / x)``, the gamma variates are ``e + f``
and ``x + z``, and the uniform one is ``e / (e + f)``.  A word of weight ``w``
then has the level ``floor((ln w + e) / (e + f))`` and the rank
``x * exp(-level * (e + f))``.  A word that occurs once has level 0 and rank
``x``, for which one hash is enough.  Ranks keep 47 bits of the hash, since the
lowest of a long text lies far out in the tail.

Everything is built from column expressions.  Rank and sample travel in one
number, whose minimum a plain aggregation finds.  Samples are drawn in blocks,
in steps that each name their results, which keeps the generated code small
and compiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
#: Samples drawn at once; more would make generated methods too long for the JVM to compile.
BLOCK = 4
#: Bits of a rank, and of the sample's name below it; the two come from different bits of a hash.
RANK_BITS, NAME_BITS = 47, 16


def _lowest_samples(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and ``_block``, the sample of lowest rank for each number of the block, rank above name."""
    numbers, c = range(BLOCK), F.col
    h, x, g, e, scale, level = ([f"_{kind}{i}" for i in numbers] for kind in ("h", "x", "g", "e", "scale", "level"))
    fixed = [*keys, "_block", "_log_weight"]
    steps = float(1 << RANK_BITS)

    def repeated(value: Column) -> Column:
        """Most words occur once and need no more than their first hash."""
        return F.when(c("_log_weight") > 0, value)

    def exponential(bits: Column) -> Column:
        return -F.ln((bits.cast("double") + 0.5) / float(1 << 32))

    def first_bits(i: int) -> Column:
        return F.shiftrightunsigned(h[i], 64 - RANK_BITS)

    hashed = terms.select(*fixed, *[F.xxhash64("_term", c("_block") * BLOCK + i).alias(h[i]) for i in numbers])
    drawn = hashed.select(
        *fixed,
        *h,
        *[repeated(-F.log1p(-(first_bits(i).cast("double") + 0.5) / steps)).alias(x[i]) for i in numbers],
        *[repeated(F.xxhash64(h[i])).alias(g[i]) for i in numbers],
    )
    spread = drawn.select(
        *fixed, *h, *x, *g, *[repeated(exponential(F.shiftrightunsigned(g[i], 32))).alias(e[i]) for i in numbers]
    )
    scaled = spread.select(
        *fixed,
        *h,
        *x,
        *e,
        *[
            repeated(c(e[i]) + F.log1p(exponential(c(g[i]).bitwiseAND(0xFFFFFFFF)) / c(x[i]))).alias(scale[i])
            for i in numbers
        ],
    )
    levelled = scaled.select(
        *fixed,
        *h,
        *x,
        *scale,
        *[repeated(F.floor((c("_log_weight") + c(e[i])) / c(scale[i]))).alias(level[i]) for i in numbers],
    )

    def sample(i: int) -> Column:
        # Ranks are compared as 1 - exp(-rank), which for words that occur once is the hash itself.
        lowered = -F.expm1(-c(x[i]) * F.exp(-c(level[i]) * c(scale[i]))) * steps
        rank = F.when(c(level[i]) > 0, lowered.cast("bigint")).otherwise(first_bits(i))
        name = c(h[i]).bitwiseXOR(F.coalesce(c(level[i]), F.lit(0)) * 0x9E3779B1).bitwiseAND((1 << NAME_BITS) - 1)
        return F.shiftleft(rank, NAME_BITS).bitwiseOR(name)

    return levelled.groupBy(*keys, "_block").agg(*[F.min(sample(i)).alias(f"_{i}") for i in numbers])


def weighted_fingerprints(df: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Return ``keys`` and ``samples``, an array of small numbers, one row per distinct key.

    Words are separated by ASCII white space and compared in lower case.  Null,
    empty and blank texts hold the empty word alone and equal each other.
    Texts that share a key are taken as one bag.  If the rows already lie
    together by one of the keys, nothing is shuffled.
    """
    if samples < 1 or samples % BLOCK:
        raise ValueError(f"samples must be a multiple of {BLOCK}")
    body = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    # The outer form keeps the optimizer from testing the array for emptiness, which would split the text twice.
    words = df.select(*keys, F.explode_outer(F.split(body, "[ \t-\r]+")).alias("_word"))
    terms = (
        words.select(*keys, F.xxhash64("_word").alias("_term"))
        .groupBy(*keys, "_term")
        .agg(F.count(F.lit(1)).alias("_weight"))
        .select(*keys, "_term", F.ln("_weight").alias("_log_weight"))
    )
    blocks = F.explode(F.sequence(F.lit(0), F.lit(samples // BLOCK - 1))).alias("_block")
    lowest = _lowest_samples(terms.select("*", blocks), keys)
    names = F.array(*[F.col(f"_{i}").bitwiseAND(0xFFFF).cast("int") for i in range(BLOCK)])
    in_order = F.sort_array(F.collect_list(F.struct("_block", names.alias("names"))))
    return lowest.groupBy(*keys).agg(F.flatten(in_order.getField("names")).alias("samples"))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, four per sample."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: the estimated similarity of two fingerprints."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.size(a)
