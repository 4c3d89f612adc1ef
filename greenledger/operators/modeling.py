"""Residual-risk model: predicts the risk score left after controls from the
ratings, the supply-chain stage and the canonical risk type.

Training runs on Spark ML.  Stage and risk type enter as indicator columns
over the declared vocabularies (one category of each left out as the
baseline), so no pass over the data is needed to discover categories; a
linear regression is then fitted with the distributed normal-equation
solver, which aggregates a small feature-by-feature matrix across tasks.
Rows whose residual score is stored are the training set; every rated row
gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger import model
from greenledger.functions import expressions as X

STAGES = [name for name, _ in model.STAGE_COLUMNS]
TYPES = list(model.RISK_TYPES)


def residual_features(risks: DataFrame) -> DataFrame:
    """Model inputs: ratings, their product, and indicators of stage and canonical risk type
    (unknown stages and types fall into the baseline)."""
    label = X.vocabulary_label(F.col("risk_type"), model.RISK_TYPES)
    stage_flags = [
        F.coalesce((F.col("stage") == s).cast("double"), F.lit(0.0)).alias(f"_stage_{i}") for i, s in enumerate(STAGES[1:])
    ]
    type_flags = [F.coalesce((label == t).cast("double"), F.lit(0.0)).alias(f"_type_{i}") for i, t in enumerate(TYPES[1:])]
    return risks.select(
        "risk_id",
        "ticker",
        "reporting_year",
        "stage",
        "risk_type",
        F.col("likelihood").cast("double").alias("likelihood_f"),
        F.col("impact").cast("double").alias("impact_f"),
        X.inherent_score().cast("double").alias("inherent_f"),
        *stage_flags,
        *type_flags,
        F.col("residual_score").cast("double").alias("residual_f"),
    ).where(F.col("likelihood_f").isNotNull() & F.col("impact_f").isNotNull())


def feature_columns() -> list[str]:
    """Names of the model's input columns, in vector order."""
    return (
        ["likelihood_f", "impact_f", "inherent_f"]
        + [f"_stage_{i}" for i in range(len(STAGES) - 1)]
        + [f"_type_{i}" for i in range(len(TYPES) - 1)]
    )


def residual_pipeline(reg_param: float = 0.0) -> Pipeline:
    """Feature assembly and the linear regression, unfitted."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_columns(), outputCol="features", handleInvalid="keep"),
            LinearRegression(featuresCol="features", labelCol="residual_f", solver="normal", regParam=reg_param),
        ]
    )


def fit_residual_model(risks: DataFrame, reg_param: float = 0.0) -> PipelineModel:
    """Fit on the rows that carry a stored residual score."""
    train = residual_features(risks).where(F.col("residual_f").isNotNull())
    return residual_pipeline(reg_param).fit(train)


def residual_risk_predictions(risks: DataFrame, fitted: PipelineModel | None = None) -> DataFrame:
    """Every rated risk row with its stored residual score and the model's prediction."""
    fitted = fitted or fit_residual_model(risks)
    scored = fitted.transform(residual_features(risks))
    return scored.select(
        "risk_id",
        "ticker",
        "reporting_year",
        "stage",
        "risk_type",
        F.col("inherent_f").cast("int").alias("inherent_score"),
        F.col("residual_f").cast("int").alias("residual_score"),
        F.col("prediction").alias("predicted_residual"),
    )
