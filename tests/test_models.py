"""The learned models score held-out crashes only, store the model, and the
death-risk scores rank deaths above survivors."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from crashlens.plans import models
from crashlens.sources.tables import load_tables
from tests.conftest import data_root


def test_fatality_risk_scores_held_out_rows(spark, sf001):
    t = load_tables(spark, sf001, ["persons", "units"])
    path = os.path.join(tempfile.mkdtemp(prefix="crashlens-model-"), "model")
    scored = models.scored_fatality_risk(t["persons"], t["units"], path).cache()
    n_expected = t["persons"].where((F.col("CRASH_ID") % 4 == 3) & F.col("DEATH_CNT").isNotNull()).count()
    assert scored.count() == n_expected
    assert scored.where((F.col("death_probability") < 0) | (F.col("death_probability") > 1)).count() == 0
    assert models.area_under_roc(scored) > 0.65
    assert PipelineModel.load(path) is not None


def test_injury_severity_predicts_known_classes(spark, sf001):
    t = load_tables(spark, sf001, ["persons", "units"])
    out = models.injury_severity_model(t["persons"], t["units"]).cache()
    classes = {r[0] for r in t["persons"].select("PRSN_INJRY_SEV_ID").distinct().collect()}
    assert {r[0] for r in out.select("predicted_severity").distinct().collect()} <= classes
    assert out.where(F.col("CRASH_ID") % 4 != 3).count() == 0
    accuracy = out.agg(F.avg((F.col("PRSN_INJRY_SEV_ID") == F.col("predicted_severity")).cast("double"))).first()[0]
    majority = (t["persons"].where(F.col("PRSN_INJRY_SEV_ID").isNotNull()).groupBy("PRSN_INJRY_SEV_ID").count()
                .orderBy(F.desc("count")).first()[1]) / t["persons"].where(F.col("PRSN_INJRY_SEV_ID").isNotNull()).count()
    assert accuracy >= majority - 0.02


def test_scoring_works_after_an_observed_write(spark, sf001):
    # A session that has used an Observation must still score with the models.
    from pyspark.sql import Observation

    obs = Observation("rows_seen")
    out = tempfile.mkdtemp(prefix="crashlens-observe-") + "/t"
    spark.range(10).observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(out)
    assert obs.get["n"] == 10
    t = load_tables(spark, sf001, ["persons", "units"])
    assert models.fatality_risk_model(t["persons"], t["units"]).limit(5).count() == 5


def test_fatality_risk_ranks_deaths_first(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.1"), ["persons", "units"])
    scored = models.scored_fatality_risk(t["persons"], t["units"]).cache()
    assert scored.where("label = 1").count() >= 200
    assert models.area_under_roc(scored) >= 0.68


def test_fatality_scores_come_from_stored_features(spark, sf001):
    loaded = load_tables(spark, sf001, ["persons", "units"])
    read = models.fatality_risk_model(loaded["persons"], loaded["units"]).inputFiles()
    assert read and not [f for f in read if f.endswith(("persons.parquet", "units.parquet"))]


def test_severity_predictions_come_from_stored_features(spark, sf001):
    loaded = load_tables(spark, sf001, ["persons", "units"])
    read = models.injury_severity_model(loaded["persons"], loaded["units"]).inputFiles()
    assert read and not [f for f in read if f.endswith(("persons.parquet", "units.parquet"))]


def test_regression_reads_stored_vectors(spark, sf001, monkeypatch):
    read = []
    fit = models.LogisticRegression.fit

    def noted(regression, data, *params):
        read.append((data.columns, data.inputFiles()))
        return fit(regression, data, *params)

    monkeypatch.setattr(models.LogisticRegression, "fit", noted)
    loaded = load_tables(spark, sf001, ["persons", "units"])
    models.injury_severity_model(loaded["persons"], loaded["units"])
    [(columns, files)] = read
    assert columns == ["features", "severity_label"] and all("/vectors/" in f for f in files)
