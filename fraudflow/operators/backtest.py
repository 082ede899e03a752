"""Replays history: would a fraud model trained on the past have worked on the next month?

Each month gets a model of its own, trained on all earlier months.  Logistic
regression is used, which learns in a few passes over the data, so that a
model for every month stays affordable.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.operators import distribution, models
from fraudflow.session import ensure_checkpoint_dir

LEAST_ROWS = 100
# Share of a month's payments that reviewers could look at, in percent.
REVIEWED = 5
REGULARISATION = 1e-3
PASSES = 30

RESULT = (
    "month date, train_rows bigint, train_fraud_rows bigint, test_rows bigint, test_fraud_rows bigint,"
    " auc double, caught_percent double"
)


def monthly_features(silver: DataFrame) -> DataFrame:
    """Labelled payments with their month, label and feature vector."""
    labelled = silver.where("is_fraud is not null")
    inputs = models.feature_frame(labelled.withColumn("transaction_id", F.trunc("timestamp", "month")))
    numbers = [c for c in inputs.columns if c.startswith("f_")]
    # Amounts reach from cents to millions and beyond; their order of magnitude is what counts.
    logs = {c: F.signum(c) * F.log1p(F.abs(c)) for c in numbers}
    frame = inputs.withColumns(logs).withColumn("label", F.col("is_fraud").cast("double"))
    flags = [c for c in inputs.columns if c.startswith("m_")]
    hashed = FeatureHasher(
        inputCols=[f"d_{d}" for d in schema.DIMENSIONS], outputCol="dims", numFeatures=models.HASHED_DIMENSIONS
    )
    vectors = VectorAssembler(inputCols=[*numbers, *flags, "dims"], outputCol="features")
    made = Pipeline(stages=[hashed, vectors]).fit(frame).transform(frame)
    return made.select(F.col("transaction_id").alias("month"), "label", "features")


def caught_percent(scored: DataFrame) -> float:
    """Share of the fraud that lies in the highest-scored payments, in percent.

    Of payments that tie at the limit, as large a part of the fraud counts as of all of them.
    """
    limit = distribution.exact_percentiles(scored, "month", "score", [100 - REVIEWED]).first()
    above, tied = F.col("score") > limit["value"], F.col("score") == limit["value"]
    fraud = F.col("label") == 1
    n = scored.agg(
        F.count_if(above).alias("above"),
        F.count_if(tied).alias("tied"),
        F.count_if(above & fraud).alias("fraud_above"),
        F.count_if(tied & fraud).alias("fraud_tied"),
        F.count_if(fraud).alias("fraud"),
    ).first()
    room = limit["rows"] * REVIEWED // 100 - n["above"]
    return 100 * (n["fraud_above"] + n["fraud_tied"] * room / n["tied"]) / n["fraud"]


def fraud_model_backtest(silver: DataFrame) -> DataFrame:
    """One row per month with at least 100 labelled payments and both labels in it and before it."""
    spark = silver.sparkSession
    ensure_checkpoint_dir(spark)
    frame = monthly_features(silver).checkpoint()
    months = frame.groupBy("month").agg(F.count("label").alias("n"), F.sum("label").cast("bigint").alias("fraud"))
    results, rows, fraud = [], 0, 0
    for m in sorted(months.collect()):  # calendar months are few
        if m.n >= LEAST_ROWS and 0 < m.fraud < m.n and 0 < fraud < rows:
            learner = LogisticRegression(regParam=REGULARISATION, maxIter=PASSES)
            model = learner.fit(frame.where(F.col("month") < m.month))
            scored = model.transform(frame.where(F.col("month") == m.month)).select(
                "month", "label", vector_to_array("probability")[1].alias("score")
            )
            scored = scored.checkpoint()
            auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(scored)
            results.append((m.month, rows, fraud, m.n, m.fraud, float(auc), caught_percent(scored)))
        rows, fraud = rows + m.n, fraud + m.fraud
    return spark.createDataFrame(results, RESULT)
