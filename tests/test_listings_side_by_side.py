"""Comparables, supply, name suggestions, price drivers and amenities against plain calculations on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from stay_analytics.operators.comparables import managed_listing_comparables, nearest_comparables
from stay_analytics.operators.drivers import adr_drivers, amenity_premium
from stay_analytics.operators.supply import listing_supply_flow, suburb_alias_suggestions
from stay_analytics.sources.schemas import CALENDAR_PRICES, LOCATION_SNAPSHOTS, MANAGED_LISTINGS, PROPERTY_ADS

DAY = dt.datetime(2025, 1, 10, 12)
POINTS = "airbnb_listing_id long, city string, bedrooms int, latitude double, longitude double"


def metres(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_nearest_equal_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        # A dense town, one point shared by many, a sparse coast, and both sides of the date line.
        where = rng.choice(["town", "town", "block", "coast", "line"])
        lat, lon = {
            "town": (-27 + rng.gauss(0, 0.01), -48 + rng.gauss(0, 0.01)), "block": (-27.001, -48.001), "coast": (rng.uniform(-60, 75), rng.uniform(-170, 170)),
            "line": (10 + rng.gauss(0, 0.02), rng.choice([-180, 180 - 1e-6]) + rng.uniform(0, 1e-7)),
        }[where]
        rows.append((i, rng.choice("aab"), rng.choice([1, 1, 2, None]), lat, lon))
    rows += [(1000, "few", 1, 0.0, 0.0), (1001, "few", 1, 50.0, 120.0), (1002, "alone", 1, 0.0, 0.0), (1003, "a", 1, None, 0.0)]
    want = defaultdict(list)
    for i, city, rooms, *at in rows:
        if i % 7 == 0 or i >= 1000:
            near = sorted((metres(at, r[3:]), r[0]) for r in rows if r[0] != i and r[1:3] == (city, rooms) and rooms and None not in (*at, *r[3:]))
            want[i] = [j for _, j in near[:10]]
    df = spark.createDataFrame(rows, POINTS)
    got = defaultdict(dict)
    for r in nearest_comparables(df.where("airbnb_listing_id % 7 = 0 OR airbnb_listing_id >= 1000"), df.selectExpr("*", "1.0D AS price")).collect():
        got[r.airbnb_listing_id][r.position] = (r.comparable_id, r.distance_m)
    by_id = {r[0]: r[3:] for r in rows}
    assert {i for i, near in want.items() if near} == set(got)
    for i, near in got.items():
        assert [near[p][0] for p in sorted(near)] == want[i] and sorted(near) == list(range(1, len(near) + 1))
        assert all(d == pytest.approx(metres(by_id[i], by_id[j]), abs=1e-3) for j, d in near.values())


def price(listing, value, time=DAY, city="a"):
    return (listing, city, time, dt.date(2025, 3, 1), value, time, "f")


def test_contracts_prices_and_bedroom_buckets(spark):
    managed = [(1, "a", dt.date(2025, 1, 20), None, 0.2), (2, "a", dt.date(2024, 1, 1), dt.date(2025, 1, 20), 0.2), (3, "a", dt.date(2024, 1, 1), dt.date(2025, 1, 19), 0.2), (4, "a", dt.date(2025, 1, 21), None, 0.2)]
    prices = [price(2, 100.0), price(2, 200.0), price(2, 0.0), price(2, 9.0, DAY - dt.timedelta(30)), price(5, 50.0), price(6, None), price(7, 70.0)]
    details = spark.createDataFrame([(1, 4), (2, 6), (3, 4), (4, 4), (5, 5), (6, 4), (7, 3)], "airbnb_listing_id long, number_of_bedrooms long")
    location = details.selectExpr("airbnb_listing_id", "'a' AS city", "0.0D AS latitude", "airbnb_listing_id / 1000 AS longitude")
    got = managed_listing_comparables(spark.createDataFrame(managed, MANAGED_LISTINGS), spark.createDataFrame(prices, CALENDAR_PRICES), details, location)
    assert {(r.airbnb_listing_id, r.position, r.comparable_id, r.own_price, r.comparable_price) for r in got.collect()} == {
        (1, 1, 2, None, 150.0), (1, 2, 5, None, 50.0), (2, 1, 5, 150.0, 50.0),
    }


def test_supply_balances_over_a_month_without_captures(spark):
    rng = random.Random(5)
    months = [dt.datetime(2024, m, 15) for m in (3, 4, 6, 7, 8)]  # nobody looked in May
    active = {c: {m: {i for i in range(40) if rng.random() < 0.5} for m in months} for c in "ab"}
    active["b"][months[1]] = set()  # b was not visited in April
    rows = [price(i, 10.0, m, c) for c in "ab" for m in months for i in active[c][m]] + [price(99, None, months[0])]
    suburb = {i: [None, "x", "y"][i % 3] for i in range(30)}
    got = listing_supply_flow(spark.createDataFrame(rows + rows[:9], CALENDAR_PRICES), spark.createDataFrame(list(suburb.items()), "airbnb_listing_id long, suburb_norm string"))
    want = {}
    for c in "ab":
        seen, last = set(), set()
        for m in months:
            now = active[c][m]
            if now:
                for s in (None, "x", "y"):
                    of = lambda group: sum(suburb.get(i) == s for i in group)
                    counts = (of(now), of(now - seen), of(now & last), of((now & seen) - last), of(last - now))
                    if any(counts):
                        want[c, s, m.date().replace(day=1)] = counts
                seen, last = seen | now, now
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want


def test_every_rule_of_name_suggestions(spark):
    known = {"a": ["centro", "praia", "praia sul", "norte"], "c": ["ab", "ba"]}
    # listing, city, suburb; the same listing under two names is evidence.
    rows = [(1, "a", "Centra"), (1, "a", "Praia"), (2, "a", "Centra"), (2, "a", "Praia")]  # one edit beats evidence
    rows += [(3, "a", "beira mar"), (3, "a", "Norte"), (4, "a", "beira mar"), (4, "a", "norte"), (5, "a", "beira mar"), (5, "a", "praia")]  # evidence
    rows += [(6, "a", "praia sudo")]  # spelling
    rows += [(7, "c", "zz"), (8, "b", "somewhere"), (8, "a", "velho"), (9, "a", None)]  # alphabet; no list; an alias
    locations = spark.createDataFrame([(i, c, s, 0.0, 0.0, DAY, DAY) for i, c, s in rows], LOCATION_SNAPSHOTS)
    ads = spark.createDataFrame([(1, "a", "BEIRA MAR", *[None] * 9)], PROPERTY_ADS)
    aliases = spark.createDataFrame([("a", "velho", "centro")], "city string, alias string, canonical string")
    suburbs = spark.createDataFrame([(c, s, s) for c, names in known.items() for s in names], "city string, suburb_norm string, display_name string")
    got = {tuple(r) for r in suburb_alias_suggestions(locations, ads, aliases, suburbs).collect()}
    assert got == {
        ("a", "centra", 2, "centro", 0, 1), ("a", "beira mar", 4, "norte", 2, 8), ("a", "praia sudo", 1, "praia sul", 0, 2),
        ("c", "zz", 1, "ab", 0, 2), ("b", "somewhere", 1, None, None, None),
    }


def test_driver_shares_equal_two_passes(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        rooms, kind = rng.choice([None, 0, 1, 2]), rng.choice(["Casa", " casa ", "flat", None])
        rows.append(("a", 1e9 + (rooms or 0) * 0.5 + rng.random(), rooms, kind, rng.choice("xyz"), rng.choice([True, False, None])))
    rows += [("same", 0.1, 1, "flat", s, None) for s in "xxyyyz"] + [("apart", float(i), i, None, None, None) for i in range(3)]
    df = spark.createDataFrame(rows, "city string, price double, number_of_bedrooms long, listing_type string, suburb_norm string, is_superhost boolean")
    got = {(r.city, r.attribute): tuple(r)[2:] for r in adr_drivers(df).collect()}
    value = {"bedrooms": lambda r: r[2], "listing_type": lambda r: r[3] and r[3].strip().lower(), "suburb": lambda r: r[4], "superhost": lambda r: r[5],
             "profile": lambda r: None if None in r[2:4] else (r[2], r[3].strip().lower())}
    for name, of in value.items():
        groups = defaultdict(list)
        for r in rows[:400]:
            if of(r) is not None:
                groups[of(r)].append(r[1] - 1e9)
        every = [p for g in groups.values() for p in g]
        squares = lambda ps: sum((p - sum(ps) / len(ps)) ** 2 for p in ps)
        share = 1 - sum(map(squares, groups.values())) / squares(every)
        n, g = len(every), len(groups)
        assert got["a", name] == (n, g, pytest.approx(share, abs=2e-6), pytest.approx(1 - (1 - share) * (n - 1) / (n - g), abs=2e-6))
    assert got["same", "suburb"] == (6, 3, None, None) and ("same", "superhost") not in got
    assert got["apart", "bedrooms"] == (3, 3, 1.0, None)


def test_amenities_cut_short_leave_the_listing_out(spark):
    rows = [
        ("a", "x", 1, 120.0, '["Pool", " pool ", "Wi-Fi"]'), ("a", "x", 1, 80.0, "[]"), ("a", "x", 1, 100.0, ' [ "Wi-Fi" , "a \\" \\u00e9" ] '),
        ("a", "x", 1, 900.0, '["Pool", "Wi-F'), ("a", "x", 1, 900.0, '["Pool"'), ("a", "x", 1, 900.0, None), ("a", "x", 1, 900.0, "[1]"),
        ("a", "x", 1, 900.0, '["Pool"]]'), ("a", "x", 1, 900.0, '{"a": "b"}'), ("a", "x", 1, 900.0, '["Pool",]'),
        ("a", None, None, 10.0, '["Pool"]'), ("a", None, None, 30.0, '["Pool"]'), ("a", "alone", 1, 70.0, '["Sauna"]'),
        ("a", "y", 1, 50.0, "[" + ", ".join(['"long text"'] * 5000) + "]"), ("a", "y", 1, 50.0, "[]"),
    ]
    got = {r.amenity: tuple(r)[2:] for r in amenity_premium(spark.createDataFrame(rows, "city string, suburb_norm string, number_of_bedrooms long, price double, amenities string")).collect()}
    near = lambda x: pytest.approx(x, abs=1e-4)
    assert got == {
        "pool": (3, 4, near((1.2 + 0.5 + 1.5) / 3), near((0.8 + 1 + 1 + 1) / 4), near(100 * (3.2 / 3 / 0.95 - 1)), False),
        "wi-fi": (2, 5, near(1.1), near((0.8 + 2 + 2) / 5), near(100 * (1.1 / 0.96 - 1)), False),
        'a " é': (1, 6, near(1.0), near(1.0), near(0.0), False), "long text": (1, 6, near(1.0), near(1.0), near(0.0), False),
    }
