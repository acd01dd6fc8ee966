"""Places, periods and circumstances against plain versions on small made-up rows."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from crashlens.plans import places, risk


def best_split(counts: list[int]) -> list[int]:
    """Of all splits, the best; then the one with fewer periods and earlier boundaries."""
    n, best = len(counts), None
    for inner in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        bounds = [0, *inner, n]
        value = -math.log(n) * len(inner)
        for a, b in itertools.pairwise(bounds):
            c = sum(counts[a:b])
            value += c * math.log(c / (b - a)) if c else 0
        if best is None or value > best[0] + 1e-9:
            best = value, bounds
    return best[1]


def test_periods_equal_the_best_of_all_splits():
    rnd = np.random.default_rng(5)
    for n in (1, 2, 5, 9):
        for _ in range(25):
            counts = np.where(np.arange(n) < rnd.integers(0, n + 1), rnd.poisson(1, n), rnd.poisson(12, n))
            assert places.steady_periods(counts) == best_split(counts.tolist())
    assert places.steady_periods(np.array([9, 0, 0, 9])) == best_split([9, 0, 0, 9])


def test_county_weeks(spark):
    monday = dt.datetime(2024, 1, 1)
    busy = [(k, monday + dt.timedelta(days=70 + k % 70)) for k in range(210)]  # from the 11th week on
    ends = [(1000, monday - dt.timedelta(days=2)), (1001, monday + dt.timedelta(days=142)), (1002, None)]
    units = spark.createDataFrame([*busy, *ends, *busy], "CRASH_ID long, CRASH_TS timestamp_ntz")
    sites = [(k, "A") for k in range(210)] + [(0, "A"), (5, "B"), (6, None), (1000, "C"), (1002, "C"), (5, None)]
    found = places.county_crash_shifts(units, spark.createDataFrame(sites, "CRASH_ID long, CNTY_NM string"))
    assert sorted(map(tuple, found.collect())) == [
        ("A", dt.date(2024, 1, 1), 10, 0, 0.0), ("A", dt.date(2024, 3, 11), 10, 210, 21.0), ("B", dt.date(2024, 1, 1), 20, 1, 0.05)]
    assert places.county_crash_shifts(units.limit(0), spark.createDataFrame(sites, "CRASH_ID long, CNTY_NM string")).collect() == []


def test_combinations_equal_counting_all_sets(spark):
    rnd = random.Random(6)
    factors, styles, roads = ["SPEED", "ALCOHOL", "NA", None], ["CAR", "TRUCK", "BIKE", "UNKNOWN"], ["CITY", "RURAL", None]
    units = [(c, rnd.choice(factors), rnd.choice(styles)) for c in range(400) for _ in range(rnd.randint(1, 3))]
    sites = [(c, rnd.choice(roads)) for c in range(380)] + [(3, "CITY"), (9999, "CITY")]
    persons = [(c, rnd.choice([0, 0, 0, 1, None])) for c in range(400)] + [(9999, 1)]
    found = risk.crash_factor_combinations(
        spark.createDataFrame(units * 2, "CRASH_ID long, CONTRIB_FACTR_1_ID string, VEH_BODY_STYL_ID string"),
        spark.createDataFrame(persons, "CRASH_ID long, DEATH_CNT int"), spark.createDataFrame(sites, "CRASH_ID long, ROAD_TYPE_ID string"))

    items = {c: set() for c in range(400)}
    for c, factor, style in units:
        items[c] |= {f"FACTOR={factor}"} - {"FACTOR=NA", "FACTOR=None"} | {f"BODY={style}"} - {"BODY=UNKNOWN"}
    for c, road in sites:
        if c in items and road:
            items[c].add(f"ROAD={road}")
    fatal = {c for c, deaths in persons if deaths and c in items}
    expected = {}
    for k in range(2, 8):
        for chosen in itertools.combinations(sorted(set().union(*items.values())), k):
            having = {c for c, held in items.items() if held.issuperset(chosen)}
            if len(having) >= 5 and len(having & fatal) * 400 > len(having) * len(fatal):
                expected[" + ".join(chosen)] = len(having), len(having & fatal), len(having & fatal) / len(having) / (len(fatal) / 400)
    rows = {r.combination: tuple(r)[1:] for r in found.collect()}
    assert rows.keys() == expected.keys()
    assert all(rows[k] == pytest.approx(expected[k]) for k in rows)


def test_death_rates_never_fall(spark):
    rnd = random.Random(7)
    key, persons, details, counts = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int", [], [], {}
    for c in range(600):
        speed, died = rnd.uniform(0, 30), int(rnd.random() < 0.3)
        persons += [(c, 1, 1, died), (c, 1, 1, 0), (c, 1, 2, None)]
        details += [(c, 1, 1, speed), (c, 1, 1, speed / 2), (c, 1, 1, -5.0), (c, 1, 1, None), (c, 1, 2, 9.0), (c, 2, 1, 9.0)]
        n, deaths = counts.get(int(speed), (0, 0))
        counts[int(speed)] = n + 1, deaths + died
    persons += [(1000, 1, 1, 1), (1001, 1, 1, 1), (1002, None, 1, 1)]
    details += [(1000, 1, 1, math.inf), (1001, 1, 1, math.nan), (1002, None, 1, 3.0)]
    people, seats = spark.createDataFrame(persons, f"{key}, DEATH_CNT int"), spark.createDataFrame(details, f"{key}, SEAT_DELTA_V double")
    found = {r.delta_v: tuple(r)[1:] for r in risk.delta_v_death_curve(people, seats).collect()}
    points = sorted(counts)
    for at, v in enumerate(points):  # the largest, over starts, of the smallest mean up to any end
        rate = max(
            min(sum(counts[x][1] for x in points[a : b + 1]) / sum(counts[x][0] for x in points[a : b + 1]) for b in range(at, len(points)))
            for a in range(at + 1))
        assert found[v] == (*counts[v], pytest.approx(rate))
    assert len(found) == len(points)
    assert risk.delta_v_death_curve(people.limit(0), seats).collect() == []
