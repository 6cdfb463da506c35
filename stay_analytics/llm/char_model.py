"""Character n-gram model with interpolated modified Kneser-Ney smoothing, as tables.

An n-gram is one long: ``ORDER`` characters of ``CHAR_BITS`` bits each, the
last character lowest. So the n-gram without its first character is a mask,
and its context a shift, and every step of the estimate is a join or a sum
over (language, n-gram) tables that Spark shards by key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

ORDER = 4
CHAR_BITS = 12
_LOW = (1 << CHAR_BITS) - 1


def char_codes(text: str) -> np.ndarray:
    """Characters as numbers from 1 to 4095; those above U+0FFE share numbers."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.where(points < _LOW, points, points % (_LOW - 1)) + 1


def grams(codes: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each character; before the text lie zeros."""
    padded = np.concatenate([np.zeros(ORDER - 1, np.int64), codes])
    out = np.zeros(len(codes), np.int64)
    for i in range(ORDER):
        out = (out << CHAR_BITS) | padded[i : i + len(codes)]
    return out


def _suffix(gram: Column, order: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << CHAR_BITS * order) - 1))


def _levels(counts: DataFrame) -> list[DataFrame]:
    """Counts per order from 1 up: raw at the top, below it the number of different characters before."""
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        above = levels[0]
        shorter = above.groupBy("lang", _suffix(F.col("gram"), order).alias("gram")).agg(F.count("*").alias("n"))
        levels.insert(0, stored(shorter, f"{order}-grams"))
    return levels


def _discounts(level: DataFrame) -> DataFrame:
    """Per language, what is taken off n-grams seen once, twice and more often."""
    n = lambda k: F.greatest(F.count_if(F.col("n") == k), F.lit(1)).cast("double")
    share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    # Tiny samples can give values out of range; a discount lies between 0 and the count.
    bounded = lambda k, c: F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), c)).alias(f"d{k}")
    return (
        level.groupBy("lang").agg(*[n(k).alias(f"n{k}") for k in (1, 2, 3, 4)])
        .select("lang", bounded(1, 1 - 2 * share * F.col("n2") / F.col("n1")),
                bounded(2, 2 - 3 * share * F.col("n3") / F.col("n2")), bounded(3, 3 - 4 * share * F.col("n4") / F.col("n3")))
    )


def probabilities(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Probability of the last character after the others, for every wanted n-gram.

    ``counts`` (lang, gram, n) holds the n-grams of the training text and
    ``wanted`` (lang, gram) any n-grams, seen in training or not. Returns
    ``wanted`` with ``p``; a language without training text gives no rows.
    """
    levels = _levels(counts)
    below = None
    for order, level in enumerate(levels, 1):
        taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        kept = level.join(_discounts(level), "lang").withColumn("taken", taken)
        context = F.shiftright("gram", CHAR_BITS)
        after = kept.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.sum("taken").alias("freed"))
        need = wanted.select("lang", _suffix(F.col("gram"), order).alias("gram")).distinct()
        found = (
            need.withColumn("context", context)
            .join(after, ["lang", "context"], "inner" if order == 1 else "left")
            .join(kept.select("lang", "gram", (F.col("n") - F.col("taken")).alias("own")), ["lang", "gram"], "left")
        )
        if below is None:
            # Below single characters lies an even spread over all character numbers.
            found = found.withColumn("under", F.lit(1.0 / _LOW))
        else:
            found = found.withColumn("shorter", _suffix(F.col("gram"), order - 1)).join(
                below.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("under")), ["lang", "shorter"]
            )
        seen = (F.coalesce("own", F.lit(0.0)) + F.col("freed") * F.col("under")) / F.col("total")
        below = stored(found.select("lang", "gram", F.coalesce(seen, F.col("under")).alias("p")), f"{order}-gram-probabilities")
    return below
