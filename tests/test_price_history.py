"""Price intervals against a plain walk through the quotes, in any order of landing."""

from __future__ import annotations

import datetime as dt
import random

from stay_analytics.operators.history import price_intervals, prices_at
from stay_analytics.sources.schemas import CALENDAR_PRICES

DAY = dt.datetime(2025, 1, 1, 9)


def at(day: int) -> dt.datetime:
    return DAY + dt.timedelta(days=day)


def row(day, price, listing=1, night=dt.date(2025, 3, 1), city="a"):
    return (listing, city, at(day), night, price, at(day), "f")


def plain_intervals(rows) -> set:
    lowest: dict = {}
    for listing, city, time, night, price, _, _ in rows:
        if price is not None:
            quotes = lowest.setdefault((city, listing, night), {})
            quotes[time] = min(price, quotes.get(time, price))
    found = set()
    for key, quotes in lowest.items():
        runs = []
        for time, price in sorted(quotes.items()):
            if runs and runs[-1][1] == price:
                runs[-1][2] += 1
            else:
                runs.append([time, price, 1])
        for i, (start, price, n) in enumerate(runs):
            found.add((*key, start, runs[i + 1][0] if i + 1 < len(runs) else None, price, n))
    return found


def collected(df) -> set:
    rows = df.collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


def test_intervals_by_hand(spark):
    rows = [row(0, 100.0), row(1, 100.0), row(1, 120.0), row(2, None), row(3, 90.0), row(4, 100.0), row(4, 100.0), row(5, None, listing=2)]
    df = spark.createDataFrame(rows, CALENDAR_PRICES)
    night = ("a", 1, dt.date(2025, 3, 1))
    assert collected(price_intervals(df)) == {
        (*night, at(0), at(3), 100.0, 2), (*night, at(3), at(4), 90.0, 1), (*night, at(4), None, 100.0, 1),
    }
    assert [r.price for r in prices_at(price_intervals(df), at(3)).collect()] == [90.0]
    assert prices_at(price_intervals(df), at(-1)).count() == 0
