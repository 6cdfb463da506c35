"""Words that mark toxic documents, learned from labelled ones.

A word marks toxic text if more toxic documents hold it than chance explains,
by a likelihood-ratio test per language, and several times as many as of the
clean ones: given enough labels, chance explains hardly any difference between
common words, however small. It weighs the logarithm of how much
oftener toxic documents hold it than clean ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

# Likelihood-ratio statistic from which a word counts; chance alone exceeds it for one word in 2,000.
LEAST_EVIDENCE = 12.0
# How many times as often toxic documents must hold a word as clean ones.
LEAST_TIMES = 4.0


def _words(text: str) -> Column:
    """The different words of a text in small letters, one row each."""
    return F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}]+"))).alias("word")


def toxic_words(labelled: DataFrame) -> DataFrame:
    """Words (lang, word, weight) that mark toxic documents among ``labelled`` (lang, text, toxic)."""
    sides = [F.count_if("toxic"), F.count_if(~F.col("toxic"))]
    totals = labelled.groupBy("lang").agg(sides[0].alias("all_toxic"), sides[1].alias("all_clean"))
    held = labelled.select("lang", "toxic", _words("text")).groupBy("lang", "word").agg(sides[0].alias("toxic"), sides[1].alias("clean"))
    toxic, clean, all_toxic, all_clean = (F.col(c) for c in ("toxic", "clean", "all_toxic", "all_clean"))
    share = (toxic + clean) / (all_toxic + all_clean)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (
        part(toxic, all_toxic * share) + part(all_toxic - toxic, all_toxic * (1 - share))
        + part(clean, all_clean * share) + part(all_clean - clean, all_clean * (1 - share))
    )
    weight = F.log((toxic + 0.5) / (all_toxic + 1)) - F.log((clean + 0.5) / (all_clean + 1))
    return (
        held.filter("toxic > 0").join(totals, "lang")
        .filter((evidence >= LEAST_EVIDENCE) & (weight >= F.log(F.lit(LEAST_TIMES)))).select("lang", "word", weight.alias("weight"))
    )


def toxicities(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Summed weight of the toxic words in each text, by ``text_hash``; texts without such words are left out.

    ``texts`` has the columns lang, text and text_hash.
    """
    marks = stored(toxic_words(labelled), "toxic-words")
    # Equal texts share a hash, so a word counts once however many copies hold it.
    found = texts.select("lang", "text_hash", _words("text")).join(marks, ["lang", "word"]).select("text_hash", "word", "weight").distinct()
    # Rounded, so that the order of the sum does not part equal figures.
    return found.groupBy("text_hash").agg(F.round(F.sum("weight"), 6).alias("toxicity"))
