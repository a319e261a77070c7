"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing its count times its length, since long
words say more.  For every sample a word draws two gamma variables and a uniform
one from a hash of the word; its weight fixes a step on the word's own scale, and
the word with the smallest value wins.  Two texts share a winner with a chance
equal to the generalised Jaccard similarity of their weighted bags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import WHITE_SPACE, whole_text

SAMPLES = 32
_LENGTH = (1 << 31) - 1
DIGITS = 8  # hexadecimal digits of a fingerprint that each sample fills


def _sample(i: int) -> Column:
    """The sampled value of a word of weight exp(``log_weight``); the smallest of a text wins.

    With r and c from Gamma(2, 1) and b uniform, the step is t = floor(ln w / r + b)
    and the value c / exp(r (t - b + 1)), compared by its logarithm.
    """
    bits, more = F.xxhash64("word", F.lit(2 * i)), F.xxhash64("word", F.lit(2 * i + 1))

    def uniform(x: Column, shift: int) -> Column:
        return (F.shiftrightunsigned(x, shift).bitwiseAND(0x1FFFFF) + 0.5) / float(1 << 21)

    r = -F.ln(uniform(bits, 0) * uniform(bits, 21))
    log_c = F.ln(-F.ln(uniform(more, 0) * uniform(more, 21)))
    b = uniform(bits, 42)
    return log_c - r * (F.floor(F.col("log_weight") / r + b) - b + 1)


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text", carry: Sequence[str] = (), samples: int = SAMPLES) -> DataFrame:
    """One ``fingerprint`` per distinct ``keys``, a string of ``samples`` * 8 hexadecimal digits.

    ``carry`` names numeric columns to keep, which must be constant per key.
    Texts without words, null or empty, share one fingerprint.  If rows repeat a
    key, the smallest samples of all of them count.
    """
    words = F.split(F.trim(F.regexp_replace(whole_text(text), WHITE_SPACE, " ")), " ")
    # A word's number is its hash, whose lowest 31 bits hold its length.  Sorted, equal words form runs.
    number = F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(~_LENGTH).bitwiseOR(F.length(w).cast("long")))
    rows = texts.select(*keys, *carry, F.array_sort(number).alias("w"))
    starts = F.filter(F.sequence(F.lit(1), F.size("w")), lambda i: (i == 1) | (F.get("w", i - 1) != F.get("w", i - 2)))
    rows = rows.withColumn("at", starts)

    def weighed(at: Column, k: Column) -> Column:
        end = F.coalesce(F.get("at", k + 1), F.size("w") + 1)
        return F.struct(F.get("w", at - 1).alias("word"), (end - at).alias("n"))

    bags = rows.select(*keys, *carry, F.explode(F.transform("at", weighed)).alias("b")).select(*keys, *carry, "b.word", "b.n")
    weight = F.greatest(F.col("n") * F.col("word").bitwiseAND(_LENGTH), F.lit(1))
    bags = bags.withColumn("log_weight", F.ln(weight.cast("double")))
    kept = [F.first(c).alias(c) for c in carry]
    lowest = bags.groupBy(*keys).agg(*[F.min(_sample(i)).alias(f"s{i}") for i in range(samples)], *kept)
    digits = [F.substring(F.lpad(F.hex(F.xxhash64(f"s{i}")), 16, "0"), 1, DIGITS) for i in range(samples)]
    return lowest.select(*keys, *carry, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """The share of samples on which two fingerprints agree: an estimate of their texts' similarity."""
    same = [(F.substring(a, DIGITS * i + 1, DIGITS) == F.substring(b, DIGITS * i + 1, DIGITS)).cast("int") for i in range(samples)]
    total = same[0]
    for x in same[1:]:
        total = total + x
    return total / float(samples)
