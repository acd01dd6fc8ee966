"""Licence holders across crashes, on small made-up rows."""

import datetime as dt
import random

from crashlens.plans import holders

DETAILS = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, LIC_HOLDER_ID long"


def grouped(pairs: list[tuple]) -> dict:
    """Groups found by merging sets, one pair after the other."""
    group = {}
    for crash, holder in pairs:
        joined = group.get(("crash", crash), {("crash", crash)}) | group.get(("holder", holder), {("holder", holder)})
        for node in joined:
            group[node] = joined
    out = {}
    for crash, _ in pairs:
        nodes = group["crash", crash]
        crashes = [n for kind, n in nodes if kind == "crash"]
        out[crash] = (min(crashes), len(crashes), len(nodes) - len(crashes))
    return out


def test_crashes_are_grouped_over_any_distance(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randint(1, 300), rnd.randint(1, 200)) for _ in range(260)]
    pairs += [(c, 1000 + c // 2) for c in range(1001, 2001)] + [(c, 5000 + (c + 1) // 2) for c in range(1001, 2001)]  # a chain of 1,000
    pairs += [(9000, h) for h in range(9000, 9400)] + [(9001 + c, 9000) for c in range(50)]  # one large crash, one busy holder
    rows = [(c, 1, k, h) for k, (c, h) in enumerate(pairs)] * 2 + [(77777, 1, 1, None), (9000, None, None, 9000)]
    found = holders.shared_driver_crash_groups(spark.createDataFrame(rows, DETAILS).repartition(5)).collect()
    assert {r.CRASH_ID: tuple(r)[1:] for r in found} == grouped(pairs)
    assert len(found) == len({c for c, _ in pairs})


def test_crashes_at_the_same_time_are_not_prior(spark):
    at = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 9), dt.datetime(2024, 3, 11)]
    units = spark.createDataFrame([(c, t) for c, t in enumerate(at, 1)] + [(3, None), (5, None)], "CRASH_ID long, CRASH_TS timestamp_ntz")
    # Holder 7 is in every crash, twice in the first; crash 5 has no time.
    seats = [(c, 1, 1, 7) for c in range(1, 6)] + [(1, 2, 1, 7), (1, 1, 1, 7), (2, None, 1, 7), (1, 1, 1, 8), (1, 1, 1, None)]
    charges = [(1, 1, 1, "A"), (1, 1, 1, "B"), (1, 2, 1, "A"), (1, 3, 1, "A"), (2, None, 1, "A"), (3, 1, 1, "A"), (5, 1, 1, "A")]
    found = holders.driver_history_at_crash(
        spark.createDataFrame(seats, DETAILS), units, spark.createDataFrame(charges, "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string"))
    assert {(r.LIC_HOLDER_ID, r.CRASH_ID): tuple(r)[3:] for r in found.collect()} == {
        (7, 1): (0, None, 0), (7, 2): (0, None, 0), (7, 3): (2, at[0], 3), (7, 4): (3, at[2], 4), (8, 1): (0, None, 0)}


def test_history_of_a_busy_holder(spark):
    rnd = random.Random(4)
    times = {c: dt.datetime(2022, 1, 1) + dt.timedelta(hours=rnd.randint(0, 500)) for c in range(600)}
    units = spark.createDataFrame(list(times.items()), "CRASH_ID long, CRASH_TS timestamp_ntz")
    charges = spark.createDataFrame([(c, 1, 1, "A") for c in times if c % 3 == 0], "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string")
    found = holders.driver_history_at_crash(spark.createDataFrame([(c, 1, 1, 7) for c in times], DETAILS), units, charges).collect()
    for row in found:
        earlier = [c for c, t in times.items() if t < times[row.CRASH_ID]]
        expected = len(earlier), max((times[c] for c in earlier), default=None), sum(c % 3 == 0 for c in earlier)
        assert (row.prior_crashes, row.last_crash_ts, row.prior_charges) == expected


def test_offenders_are_drivers_charged_in_several_crashes(spark):
    person = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, DRVR_LIC_STATE_ID string, DRVR_ZIP string, RPT_TS timestamp_ntz"
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    persons = [(1, 1, 1, "DRIVER", "TX", "1", old), (2, 1, 1, "DRIVER", "OK", None, new), (2, 1, 1, "DRIVER", "OK", "9", new),
               (2, 1, 1, "DRIVER", "NM", "7", None), (3, 1, 1, "PASSENGER", "AZ", "3", new), (4, 1, 1, "DRIVER", "TX", "1", old)]
    charges = [(1, 1, 1, "SPEEDING"), (1, 1, 1, "SPEEDING 20 OVER"), (2, 1, 1, "SPEEDING"), (3, 1, 1, "SPEEDING"), (4, 1, 1, "speeding"),
               (4, 1, None, "SPEEDING")]
    seats = [(1, 1, 1, 7), (2, 1, 1, 7), (3, 1, 1, 8), (1, 1, 1, 8), (4, 1, 1, 7), (2, 1, 1, 7)]
    found = holders.charge_repeat_offenders(
        spark.createDataFrame(charges, "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string"),
        spark.createDataFrame(persons, person), spark.createDataFrame(seats, DETAILS)).collect()
    assert [tuple(r) for r in found] == [(7, "OK", "9", 2, 3)]
