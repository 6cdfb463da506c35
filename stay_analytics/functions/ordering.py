"""Top-1 per key without a window: the "latest snapshot" operator.

A ``row_number`` window sends every row of a key to one task and sorts it
there, so one hot key (a listing captured millions of times) becomes one
straggler task. Here the winner is chosen by ``max`` over a struct of sort
keys, an ordinary aggregate that Spark combines map-side: each input
partition keeps one row per key before the shuffle, however hot the key.

An ordering is a list of ``(column, rule)`` pairs, most significant first,
where ``rule`` is one of ``desc_nulls_first``, ``desc_nulls_last``,
``asc_nulls_first`` or ``asc_nulls_last``. The whole row is the final key,
so the winner is deterministic even when every listed column ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES = ("desc_nulls_first", "desc_nulls_last", "asc_nulls_first", "asc_nulls_last")


def _reversed(col: Column, dtype: T.DataType) -> Column:
    """A key whose ascending order is the descending order of ``col``."""
    if isinstance(dtype, T.StringType):
        # Invert every UTF-8 byte through its hex digits; 'Z' sorts above all
        # hex digits, so a prefix ranks above its extensions, as it must.
        hexed = F.hex(F.encode(col, "UTF-8"))
        return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.BooleanType):
        return ~col
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"cannot order ascending by type {dtype.simpleString()}")


def _sort_keys(df: DataFrame, order: Sequence[tuple[str, str]]) -> list[Column]:
    keys: list[Column] = []
    for name, rule in order:
        if rule not in RULES:
            raise ValueError(f"unknown ordering rule {rule!r}; expected one of {RULES}")
        col = F.col(name)
        nulls_first = rule.endswith("nulls_first")
        if nulls_first:
            keys.append(col.isNull())
        if rule.startswith("desc"):
            keys.append(col)
        else:
            keys.append(_reversed(col, df.schema[name].dataType))
    return keys


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the whole first row per key under ``order``; columns unchanged."""
    sort_keys = [k.alias(f"_k{i}") for i, k in enumerate(_sort_keys(df, order))]
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    best = df.groupBy(*keys).agg(F.max(F.struct(*sort_keys, row)).alias("_best"))
    return best.select("_best._row.*")
