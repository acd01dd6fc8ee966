"""Repeating, reordering or repartitioning input rows changes no answer."""

import pytest
from pyspark.sql import functions as F

from crashlens.plans import breakdowns, crashes, readings, standard
from tests.edge_tables import edge_table

ANALYSES = [
    ("male_fatality_crashes", lambda t: standard.male_fatality_crashes(t["persons"])),
    ("fatal_no_airbag_makes", lambda t: standard.fatal_no_airbag_makes(t["persons"], t["units"])),
    ("licensed_hit_and_run_count", lambda t: standard.licensed_hit_and_run_count(t["persons"], t["units"])),
    ("top_ethnicity_by_body_style", lambda t: standard.top_ethnicity_by_body_style(t["persons"], t["units"])),
    ("alcohol_crash_zips", lambda t: standard.alcohol_crash_zips(t["persons"], t["units"])),
    ("insured_severe_damage_crashes", lambda t: standard.insured_severe_damage_crashes(t["damages"], t["units"])),
    ("speeding_makes", lambda t: standard.speeding_makes(t["charges"], t["persons"], t["units"])),
    ("fatal_crash_car_makes", lambda t: readings.fatal_crash_car_makes(t["persons"], t["units"])),
    ("female_free_crash_top_state", lambda t: readings.female_free_crash_top_state(t["persons"])),
    ("speeding_charges_by_state", lambda t: breakdowns.speeding_charges_by_state(t["charges"], t["persons"])),
    ("crash_rollup", lambda t: crashes.crash_rollup(t["persons"], t["units"], t["charges"], t["damages"])),
]


def _tables(spark, transform):
    from crashlens.sources.tables import distinct_rows

    return {n: distinct_rows(transform(edge_table(spark, n))) for n in ("persons", "units", "charges", "damages")}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name,fn", ANALYSES, ids=[a[0] for a in ANALYSES])
def test_repeats_order_and_partitioning_do_not_matter(spark, name, fn):
    plain = _rows(fn(_tables(spark, lambda df: df)))
    repeated = _rows(fn(_tables(spark, lambda df: df.unionByName(df).unionByName(df.limit(2)))))
    shuffled = _rows(fn(_tables(spark, lambda df: df.repartition(5).orderBy(F.rand(3)))))
    assert repeated == plain
    assert shuffled == plain
