"""Learned models over person and vehicle attributes (Spark ML).

Each person row is joined with one record of its unit: the latest filed
version of the unit key, so re-reported units do not multiply person rows.  Coded columns are one-hot
encoded (a code not seen in training counts as none), numeric columns are
imputed with a missing-value flag, and a logistic regression is fitted.
Fitting runs distributed (treeAggregate over the training rows); the driver
holds only the code dictionaries and the coefficients.

Training uses crashes with CRASH_ID % 4 != 3; crashes with CRASH_ID % 4 = 3
are held out and scored, so a crash never contributes to both.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import model
from crashlens.operators.staging import staged

K = model.UNIT_KEY
PERSON_CODES = [
    "PRSN_TYPE_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID",
    "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID",
]
UNIT_CODES = [
    "UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID",
    "VEH_HNR_FL", "FIN_RESP_TYPE_ID", "VEH_PARKED_FL", "VEH_MAKE_ID",
]
CODES = PERSON_CODES + UNIT_CODES
NUMBERS = ["age", "age_missing", "vehicle_age", "vehicle_age_missing"]
MOST_VEHICLE_AGE = 120
#: No limit in practice: every code seen in training gets its slot.
MOST_CODES = 2**31 - 1


def held_out() -> F.Column:
    """Crashes kept out of training and scored: CRASH_ID % 4 = 3."""
    return F.col("CRASH_ID") % 4 == 3


def unit_features(units: DataFrame) -> DataFrame:
    """One row per unit key: the latest version's coded columns and the
    vehicle's age at the crash (implausible ages read as missing; a model year
    may begin in the year before)."""
    rest = [c for c in UNIT_CODES + ["VEH_MOD_YEAR", "CRASH_TS"] if c not in
            ("VEH_COLOR_ID", "VEH_DMAG_SCL_1_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID")]
    order = ["RPT_TS", "VEH_COLOR_ID", "VEH_DMAG_SCL_1_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID"] + rest
    latest = (units.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
              .groupBy(*K).agg(F.max(F.struct(*order)).alias("__u")))
    age = F.year("__u.CRASH_TS") - F.col("__u.VEH_MOD_YEAR")
    return latest.select(*K, *[F.col(f"__u.{c}").alias(c) for c in UNIT_CODES],
                         F.when(age.between(-1, MOST_VEHICLE_AGE), F.greatest(age, F.lit(0))).alias("VEH_AGE"))


def person_features(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct person rows with their unit's attributes and numeric
    features (age and vehicle age, imputed, with missing flags)."""
    joined = persons.join(unit_features(units), on=K, how="left")
    age = F.col("PRSN_AGE")
    vehicle_age = F.col("VEH_AGE")
    return (joined
            .withColumn("age", F.coalesce(age, F.lit(35)).cast("double"))
            .withColumn("age_missing", age.isNull().cast("double"))
            .withColumn("vehicle_age", F.coalesce(vehicle_age, F.lit(10)).cast("double"))
            .withColumn("vehicle_age_missing", vehicle_age.isNull().cast("double"))
            .fillna("__missing__", subset=CODES))


def _stored_features(data: DataFrame, label: str) -> DataFrame:
    """What a model needs of ``data``, stored once: fitting and scoring read it
    several times, and would join the records again each time."""
    return staged(data.select(*model.PERSON_KEY, label, *CODES, *NUMBERS), "features")


def _fit_and_store(pipeline: Pipeline, data: DataFrame, model_path: str | None) -> PipelineModel:
    """Fit, store the model (below the shared folder when no path is given)
    and return the stored model loaded back.

    Codes are turned into feature vectors once: the regression reads the stored
    vectors, where it would otherwise encode every row again for each of its
    passes that come before its own cache.

    Scoring uses the stored model: it is what later scoring jobs use, and it
    carries no training summary (which holds a reference to the session and
    would otherwise be shipped with every scoring task).
    """
    from crashlens.session import new_run_dir

    path = model_path or f"{new_run_dir(data.sparkSession, 'model')}/model"
    stages = pipeline.getStages()
    at = next(i for i, stage in enumerate(stages) if isinstance(stage, LogisticRegression))
    encoding, regression, after = Pipeline(stages=stages[:at]).fit(data), stages[at], stages[at + 1:]
    vectors = staged(encoding.transform(data).select(regression.getFeaturesCol(), regression.getLabelCol()), "vectors")
    PipelineModel([*encoding.stages, regression.fit(vectors), *after]).write().overwrite().save(path)
    return PipelineModel.load(path)


def _pipeline(label: str, family: str, max_iter: int = 50) -> Pipeline:
    # One vector over the codes of all columns: building one for each column took longer than fitting.
    codes = ", ".join(f"concat('{c}=', {c})" for c in CODES)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, array({codes}) AS codes FROM __THIS__"),
        CountVectorizer(inputCol="codes", outputCol="codes__vec", binary=True, vocabSize=MOST_CODES),
        VectorAssembler(inputCols=["codes__vec", *NUMBERS], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, family=family,
                           maxIter=max_iter, regParam=0.001, elasticNetParam=0.0),
    ])


def scored_fatality_risk(persons: DataFrame, units: DataFrame, model_path: str | None = None) -> DataFrame:
    """Held-out person rows with their label and death probability.

    Rows with a NULL DEATH_CNT are neither trained on nor scored.  The fitted
    pipeline is stored at ``model_path`` when given, for later scoring.
    """
    data = _stored_features(person_features(persons, units).where(F.col("DEATH_CNT").isNotNull())
                            .withColumn("label", (F.col("DEATH_CNT") >= 1).cast("double")), "label")
    fitted = _fit_and_store(_pipeline("label", "binomial"), data.where(~held_out()), model_path)
    scored = fitted.transform(data.where(held_out()))
    return scored.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "label",
                         vector_to_array("probability")[1].alias("death_probability"))


def fatality_risk_model(persons: DataFrame, units: DataFrame, model_path: str | None = None) -> DataFrame:
    """Probability of death for each held-out person row."""
    return scored_fatality_risk(persons, units, model_path).drop("label")


def area_under_roc(scored: DataFrame) -> float:
    """AUC of death_probability against label over a scored frame."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol="death_probability", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored)


def injury_severity_model(persons: DataFrame, units: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted injury severity class for each held-out person row with a
    recorded severity, with the predicted class's probability."""
    data = _stored_features(person_features(persons, units).where(F.col("PRSN_INJRY_SEV_ID").isNotNull()), "PRSN_INJRY_SEV_ID")
    training = data.where(~held_out())
    severities = StringIndexer(inputCol="PRSN_INJRY_SEV_ID", outputCol="severity_label").fit(training)
    pipeline = _pipeline("severity_label", "multinomial")
    names = IndexToString(inputCol="prediction", outputCol="predicted_severity", labels=severities.labels)
    pipeline.setStages([*pipeline.getStages(), names])  # stored with the model, so later jobs get class names
    scored = _fit_and_store(pipeline, severities.transform(training), model_path).transform(data.where(held_out()))
    return scored.select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID",
        "predicted_severity",
        F.array_max(vector_to_array("probability")).alias("confidence"))
