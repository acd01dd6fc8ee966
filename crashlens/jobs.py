"""One callable per analysis: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the extracts as ``<table>.parquet``.  Each
job reads only the extracts it needs, removes repeated rows and returns the
analysis as a lazy DataFrame; the caller decides when to run it (``show``,
``collect`` or a write).  Jobs that store results write below the session's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens import model
from crashlens.plans import approx, breakdowns, codebook, crashes, history, holders, places, projection, quality, readings
from crashlens.plans import release, report, risk, standard, storage
from crashlens.session import new_run_dir
from crashlens.sources.tables import load_tables, read_table, stored_version


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    loaded = load_tables(spark, tables_dir, names)
    return [loaded[n] for n in names]


# The ten standard analyses.

def male_fatality_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return standard.male_fatality_crashes(persons)


def two_wheeler_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return standard.two_wheeler_count(units)


def fatal_no_airbag_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return standard.fatal_no_airbag_makes(persons, units)


def licensed_hit_and_run_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return standard.licensed_hit_and_run_count(persons, units)


def top_non_female_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return standard.top_non_female_state(persons)


def casualty_makes_3_to_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return standard.casualty_makes_3_to_5(units)


def top_ethnicity_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return standard.top_ethnicity_by_body_style(persons, units)


def alcohol_crash_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return standard.alcohol_crash_zips(persons, units)


def insured_severe_damage_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    damages, units = _t(spark, tables_dir, "damages", "units")
    return standard.insured_severe_damage_crashes(damages, units)


def speeding_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    charges, persons, units = _t(spark, tables_dir, "charges", "persons", "units")
    return standard.speeding_makes(charges, persons, units)


# Breakdowns behind the standard analyses.

def deaths_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return breakdowns.deaths_by_make(units)


def hit_and_run_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return breakdowns.hit_and_run_by_make(units)


def top_vehicle_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return breakdowns.top_vehicle_colors(units)


def top_license_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return breakdowns.top_license_states(persons)


def make_harm_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return breakdowns.make_harm_ranking(units)


def top_make_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return breakdowns.top_make_per_state(persons, units)


def body_style_ethnicity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return breakdowns.body_style_ethnicity_counts(persons, units)


def insured_share_by_damage_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return breakdowns.insured_share_by_damage_level(units)


def speeding_charges_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    charges, persons = _t(spark, tables_dir, "charges", "persons")
    return breakdowns.speeding_charges_by_state(charges, persons)


def charge_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (charges,) = _t(spark, tables_dir, "charges")
    return breakdowns.charge_keyword_counts(charges)


def damaged_property_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (damages,) = _t(spark, tables_dir, "damages")
    return breakdowns.damaged_property_counts(damages)


def unhelmeted_motorcycle_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return breakdowns.unhelmeted_motorcycle_deaths(persons, units)


def restraint_fatality_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return breakdowns.restraint_fatality_rates(persons)


def alcohol_positive_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return breakdowns.alcohol_positive_by_zip(persons)


def endorsed_drivers_in_fatal_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    endorsements, persons = _t(spark, tables_dir, "endorsements", "persons")
    return breakdowns.endorsed_drivers_in_fatal_crashes(endorsements, persons)


def restriction_charge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    restrictions, charges = _t(spark, tables_dir, "restrictions", "charges")
    return breakdowns.restriction_charge_counts(restrictions, charges)


def driver_age_band_injuries(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return breakdowns.driver_age_band_injuries(persons)


def person_type_death_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return breakdowns.person_type_death_counts(persons)


# The questions as worded.

def licensed_hit_and_run_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return readings.licensed_hit_and_run_vehicles(persons, units)


def female_free_crash_top_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return readings.female_free_crash_top_state(persons)


def alcohol_car_zips_any_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return readings.alcohol_car_zips_any_spelling(persons, units)


def insured_severe_damage_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    damages, units = _t(spark, tables_dir, "damages", "units")
    return readings.insured_severe_damage_numeric(damages, units)


def speeding_makes_offence_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    charges, persons, units = _t(spark, tables_dir, "charges", "persons", "units")
    return readings.speeding_makes_offence_states(charges, persons, units)


def alcohol_factor_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return readings.alcohol_factor_zips(persons, units)


def two_wheelers_booked(spark: SparkSession, tables_dir: str) -> DataFrame:
    units, charges = _t(spark, tables_dir, "units", "charges")
    return readings.two_wheelers_booked(units, charges)


def fatal_crash_car_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return readings.fatal_crash_car_makes(persons, units)


# Crash-level views.

def crash_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the per-crash summary, store it and return the stored table."""
    persons, units, charges, damages = _t(spark, tables_dir, "persons", "units", "charges", "damages")
    summary = crashes.crash_rollup(persons, units, charges, damages)
    return storage.store_table(spark, summary, f"{new_run_dir(spark, 'crash_rollup')}/crash_summary")


def fatal_crash_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units = _t(spark, tables_dir, "persons", "units")
    return crashes.fatal_crash_count(persons, units)


def multi_vehicle_crash_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    units, persons = _t(spark, tables_dir, "units", "persons")
    return crashes.multi_vehicle_crash_share(units, persons)


def crash_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return crashes.crash_counts_by_month(units)


# Data quality.

def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in model.SCHEMAS}


def dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_counts(_raw(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(_raw(spark, tables_dir))


def code_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = {name: read_table(spark, tables_dir, name) for name in model.CODE_COLUMNS}
    return quality.code_variant_report(raw)


def validate_crash_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store valid rows per table and a quarantine table; count by status."""
    tables = load_tables(spark, tables_dir, model.SCHEMAS, dedup=False)
    return storage.validate_and_store(spark, tables, new_run_dir(spark, "validate_crash_tables"))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons, units, charges = _t(spark, tables_dir, "persons", "units", "charges")
    return quality.late_record_report(persons, units, charges)


def unit_death_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    units, persons = _t(spark, tables_dir, "units", "persons")
    return quality.unit_death_reconciliation(units, persons)


# Record history.

def unit_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    (units,) = _t(spark, tables_dir, "units")
    return history.unit_record_changes(units)


def latest_unit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all unit records into a current-version store and return the
    stored current table."""
    (units,) = _t(spark, tables_dir, "units")
    return history.upsert_unit_versions(units, f"{new_run_dir(spark, 'latest_unit_records')}/units")


def units_by_crash_month_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = read_table(spark, tables_dir, "units")
    return storage.store_units_by_month(units, f"{new_run_dir(spark, 'units_by_crash_month')}/units")


# Approximate aggregates and sampling.

def approx_crashes_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_crashes_by_state(read_table(spark, tables_dir, "persons"))


def approx_top_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_makes(read_table(spark, tables_dir, "units"))


def approx_age_quantiles_by_person_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return approx.approx_age_quantiles_by_person_type(persons)


def approx_distinct_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_vins(read_table(spark, tables_dir, "units"))


def sample_persons_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return approx.sample_persons_by_state(persons)


# Report outputs.

def export_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the five table answers as JSON Lines and return their records.
    Raw extracts are de-duplicated once for all of them."""
    run, names = new_run_dir(spark, "export_results_json"), ["persons", "units", "charges"]
    if not stored_version(spark, tables_dir):
        storage.store_distinct_extracts(spark, tables_dir, f"{run}/store", names)
        tables_dir = f"{run}/store"
    return report.export_results_json(spark, load_tables(spark, tables_dir, names), f"{run}/answers")


# Learned models.

def fatality_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on most crashes, store the model, score the held-out crashes."""
    from crashlens.plans import models

    persons, units = _t(spark, tables_dir, "persons", "units")
    return models.fatality_risk_model(persons, units, f"{new_run_dir(spark, 'fatality_risk_model')}/model")


def injury_severity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crashlens.plans import models

    persons, units = _t(spark, tables_dir, "persons", "units")
    return models.injury_severity_model(persons, units, f"{new_run_dir(spark, 'injury_severity_model')}/model")


# Exposure views.

def crash_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crashlens.plans import exposure

    (units,) = _t(spark, tables_dir, "units")
    return exposure.crash_hour_profile(units)


def plate_licence_state_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crashlens.plans import exposure

    persons, units = _t(spark, tables_dir, "persons", "units")
    return exposure.plate_licence_state_mismatch(persons, units)


def vehicle_age_fatality_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crashlens.plans import exposure

    persons, units = _t(spark, tables_dir, "persons", "units")
    return exposure.vehicle_age_fatality_rates(persons, units)


def repeat_vin_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crashlens.plans import exposure

    (units,) = _t(spark, tables_dir, "units")
    return exposure.repeat_vin_crashes(units)


# Licence holders across crashes.

def shared_driver_crash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holders.shared_driver_crash_groups(read_table(spark, tables_dir, "person_details"))


def driver_history_at_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    (charges,) = _t(spark, tables_dir, "charges")
    return holders.driver_history_at_crash(
        read_table(spark, tables_dir, "person_details"), read_table(spark, tables_dir, "units"), charges)


def charge_repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    (charges,) = _t(spark, tables_dir, "charges")
    return holders.charge_repeat_offenders(
        charges, read_table(spark, tables_dir, "persons"), read_table(spark, tables_dir, "person_details"))


# Places and circumstances.

def crash_place_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    (persons,) = _t(spark, tables_dir, "persons")
    return places.crash_place_rollup(
        read_table(spark, tables_dir, "units"), persons, read_table(spark, tables_dir, "crash_sites"))


def county_crash_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.county_crash_shifts(read_table(spark, tables_dir, "units"), read_table(spark, tables_dir, "crash_sites"))


def crash_factor_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.crash_factor_combinations(*(read_table(spark, tables_dir, name) for name in ("units", "persons", "crash_sites")))


def delta_v_death_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.delta_v_death_curve(read_table(spark, tables_dir, "persons"), read_table(spark, tables_dir, "person_details"))


# One spelling for every code.

def standardise_crash_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the extracts with standard codes and return the replacements."""
    loaded = load_tables(spark, tables_dir, codebook.CODED_TABLES, dedup=False)
    return codebook.standardise_crash_codes(spark, loaded, new_run_dir(spark, "standardise_crash_codes"))


# Records for others, and what is still to come.

def release_deidentified_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and check a release of person records, and return it."""
    (persons,) = _t(spark, tables_dir, "persons")
    return release.release_deidentified_persons(spark, persons, new_run_dir(spark, "release_deidentified_persons"))


def unit_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every unit's record as a JSON document, and return them."""
    loaded = load_tables(spark, tables_dir, model.UNIT_LEVEL_TABLES, dedup=False)
    return release.unit_case_files(spark, loaded, new_run_dir(spark, "unit_case_files"))


def project_final_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projection.project_final_deaths(read_table(spark, tables_dir, "persons"), read_table(spark, tables_dir, "units"))
