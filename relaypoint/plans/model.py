"""A diabetes risk classifier trained on the health source with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .common import table
from .topics import HEALTH_TOPICS, health_updates, latest_health_state, messages

MEASURES = ["Age", "Hypertension", "Heart_Disease", "BMI", "HbA1c_Level", "BloodGlucose_Level"]
# Clinical thresholds as extra features: HbA1c of 6.5 or more, glucose of 200 or
# more, and BMI of 30 or more; plus a squared age term.
DERIVED = ["hba1c_high", "glucose_high", "bmi_obese", "age_sq"]
NUMERIC_FEATURES = MEASURES + DERIVED
CATEGORICAL_FEATURES = ["Gender", "Smoking_History"]


def feature_frame(df: DataFrame, keep=("ID",)) -> DataFrame:
    """Features as the model expects them: doubles (NaN as missing) and trimmed, lower-cased text."""
    cols = [F.col(c) for c in keep]
    for c in MEASURES:
        v = F.col(c).cast("double")
        cols.append(F.when(~F.isnan(v), v).alias(c))
    cols += [
        (F.col("HbA1c_Level") >= 6.5).cast("double").alias("hba1c_high"),
        (F.col("BloodGlucose_Level") >= 200).cast("double").alias("glucose_high"),
        (F.col("BMI") >= 30).cast("double").alias("bmi_obese"),
        (F.col("Age").cast("double") * F.col("Age").cast("double") / 100).alias("age_sq"),
    ]
    for c in CATEGORICAL_FEATURES:
        cols.append(F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown")).alias(c))
    if "Diabetes" in df.columns:
        cols.append(F.col("Diabetes").cast("double").alias("label"))
    out = df.select(*cols)
    return out.select(*[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in DERIVED else F.col(c) for c in out.columns])


def risk_estimator(learner: str = "logistic") -> Pipeline:
    """Impute, encode and assemble the features, then fit ``learner``.

    ``logistic`` (the default) needs few passes over the data; ``gbt`` trades
    more passes for a slightly better ranking on large samples.
    """
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    stages = [
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                      outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)
        if learner == "logistic"
        else GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=7),
    ]
    return Pipeline(stages=stages)


def train_risk_model(train: DataFrame, model_path: str | None = None, learner: str = "logistic") -> PipelineModel:
    """Fit the pipeline on labelled rows; save it for reuse on streamed records."""
    model = risk_estimator(learner).fit(feature_frame(train).filter(F.col("label").isNotNull()))
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, rows: DataFrame, keep=("ID",)) -> DataFrame:
    """The columns to ``keep`` and ``p_diabetes`` for every row, one output row per input row."""
    scored = model.transform(feature_frame(rows, keep))
    return scored.select(*keep, vector_to_array("probability")[1].alias("p_diabetes"))


def save_risk_model(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Train on labelled patients whose ID is not a multiple of 5, and save the model."""
    h = table(spark, data_dir, "health_records")
    train_risk_model(h.filter((F.col("ID") % 5 != 0) & F.col("Diabetes").isNotNull()), model_path)


def diabetes_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on patients whose ID is not a multiple of 5; score the held-out ones."""
    model_path = run_dir(spark, "diabetes_risk_model")
    save_risk_model(spark, data_dir, model_path)
    held_out = table(spark, data_dir, "health_records").filter(F.col("ID") % 5 == 0)
    return score(PipelineModel.load(model_path), held_out.drop("Diabetes"))


def score_live_patients(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Diabetes risk of each patient by the current live record, from the saved model in ``model_path``.

    Without a path, a model is trained on the source and saved first.
    """
    if model_path is None:
        model_path = run_dir(spark, "diabetes_risk_model")
        save_risk_model(spark, data_dir, model_path)
    live = latest_health_state(health_updates(messages(spark, data_dir, HEALTH_TOPICS)))
    scored = score(PipelineModel.load(model_path), live, keep=("ID", "updated_at"))
    return scored.select("ID", "p_diabetes", "updated_at")
