"""Column helpers: suburb keys, parsing, rounding, correlation, ordering."""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stay_analytics.functions.dates import utc_day, week_start
from stay_analytics.functions.numeric import pearson, round_half_away, round_half_even
from stay_analytics.functions.ordering import latest_per_key
from stay_analytics.functions.text import (
    fits_boolean_text,
    fits_whole_number,
    normalise_suburb,
    parse_superhost,
    parse_whole_number,
)


def _python_norm(s):
    if s is None:
        return None
    folded = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return folded.lower().strip()


def test_normalise_suburb_cases(spark):
    rows = [("Alto São Bento",), ("\tMEIA PRAIA\t",), ("Meia-Praia",), (None,), ("  Água  Clara\n",),
            ("ﬁgueira",), ("Ｃｅｎｔｒｏ",), ("Conceição do Mar (Zona Sul)",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(normalise_suburb(F.col("s"))).collect()]
    assert got == ["alto sao bento", "meia praia", "meia-praia", None, "agua  clara", "figueira", "centro",
                   "conceicao do mar (zona sul)"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aeiouçãõáéíóúâêôàüÁÉÍÓÚÃÕÇ -\t'ﬁﬂＡｂ½")), max_size=12),
                min_size=1, max_size=8))
def test_normalise_suburb_matches_unicode_rule_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = df.select(normalise_suburb(F.col("s")).alias("n"))
    twice = once.select(normalise_suburb(F.col("n")).alias("n"))
    got = [r.n for r in once.collect()]
    assert got == [_python_norm(t) for t in texts]
    assert [r.n for r in twice.collect()] == got


def test_parse_superhost(spark):
    df = spark.createDataFrame([("True",), ("TRUE",), ("false",), ("yes",), (None,), (" True ",), ("f",)], "s string")
    got = [r[0] for r in df.select(parse_superhost(F.col("s"))).collect()]
    assert got == [True, True, False, False, None, False, False]
    fits = [r[0] for r in df.select(fits_boolean_text(F.col("s"))).collect()]
    assert fits == [True, True, True, False, None, False, False]


def test_parse_whole_number_keeps_digits_and_nulls_text(spark):
    vals = ["2", "2.0", "2.7", "studio", "4+", "", None, "1234567890123456789"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_whole_number(F.col("s"))).collect()]
    assert got == [2, 2, 2, None, None, None, None, 1234567890123456789]
    fits = [r[0] for r in df.select(fits_whole_number(F.col("s"))).collect()]
    assert fits == [True, True, False, False, False, False, False, True]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (454.5,)], "x double")
    away = [r[0] for r in df.select(round_half_away(F.col("x"), 0)).collect()]
    even = [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()]
    assert away == [3.0, 4.0, -3.0, 455.0]
    assert even == [2.0, 4.0, -2.0, 454.0]
    two = spark.createDataFrame([(1.005,)], "x double").select(round_half_away(F.col("x"), 2)).first()[0]
    assert two == 1.0


def test_pearson_null_when_constant_or_single(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 5.0), ("a", 2.0, 5.0), ("b", 1.0, 1.0), ("c", 1.0, 2.0), ("c", 2.0, 4.0), ("c", 3.0, None)],
        "g string, y double, x double",
    )
    got = {r.g: r.c for r in df.groupBy("g").agg(pearson(F.col("y"), F.col("x")).alias("c")).collect()}
    assert got["a"] is None and got["b"] is None
    assert abs(got["c"] - 1.0) < 1e-12


def test_utc_day_and_week_start(spark):
    ts = [dt.datetime(2025, 1, 19, 23, 59, 59, tzinfo=dt.timezone.utc),
          dt.datetime(2025, 1, 26, 12, 0, tzinfo=dt.timezone.utc),
          dt.datetime(2025, 1, 27, 0, 0, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    rows = df.select(utc_day(F.col("t")).alias("d")).select("d", week_start(F.col("d")).alias("w")).collect()
    assert [r.d for r in rows] == [dt.date(2025, 1, 19), dt.date(2025, 1, 26), dt.date(2025, 1, 27)]
    assert [r.w for r in rows] == [dt.date(2025, 1, 13), dt.date(2025, 1, 20), dt.date(2025, 1, 27)]


def test_latest_per_key_rules(spark):
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame(
        [(1, d1, "b"), (1, d2, None), (2, d1, "x"), (2, None, "y"), (3, d2, "b"), (3, d2, "a"), (3, d2, None)],
        "k int, d timestamp, s string",
    )
    first = {r.k: (r.d, r.s) for r in latest_per_key(
        df, ["k"], [("d", "desc_nulls_first"), ("s", "asc_nulls_last")]).collect()}
    # The newest row wins whole, with its null suburb; a null date wins;
    # ties go to the smallest text, nulls last.
    assert first[1] == (d2, None)
    assert first[2] == (None, "y")
    assert first[3] == (d2, "a")
    last = {r.k: (r.d, r.s) for r in latest_per_key(
        df, ["k"], [("d", "desc_nulls_last"), ("s", "asc_nulls_last")]).collect()}
    assert last[2] == (d1, "x")


def test_latest_per_key_text_prefix_orders_first(spark):
    df = spark.createDataFrame([(1, "ab"), (1, "abc"), (1, "abd"), (2, "b"), (2, "ab")], "k int, s string")
    got = {r.k: r.s for r in latest_per_key(df, ["k"], [("s", "asc_nulls_last")]).collect()}
    assert got == {1: "ab", 2: "ab"}
