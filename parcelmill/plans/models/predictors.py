"""Predict a shipment's failure risk and transit time from features available at dispatch.

Both are L2-regularised linear models over hashed features. Feature hashing needs no vocabulary,
so a model has a fixed size and can score unseen carriers and locations.
"""

import math
from abc import ABC, abstractmethod
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    cos,
    datediff,
    dayofweek,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    lower,
    median,
    month,
    replace,
    sin,
    try_divide,
    when,
)

from parcelmill.functions.text import resolve_country
from parcelmill.operators.joins import ensure_size_stats, skewed_join
from parcelmill.sources.parquet import materialize_parquet
from parcelmill.sources.workspace import checkpoint
from parcelmill.statuses import DELIVERED, FAILED, has_status

_NUM_HASH_FEATURES = 2**15

# Fits converge to `tol` in about 100 to 150 iterations. Reaching `maxIter` is an error.
_FIT_PARAMS = {
    "tol": 1e-6,
    "maxIter": 5000,
    "standardization": False,
    "weightCol": "count",
}


class Predictor(ABC):
    """Base class for a model saved in `output_dir` together with its holdout metrics."""

    output: str
    fallback: float

    def __init__(self, output_dir: str):
        self.model_path = f"{output_dir}/model"
        self.quality_path = f"{output_dir}/quality"

    @abstractmethod
    def label(self) -> Column:
        """Return the training label for a Silver row, or null to exclude the row."""

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return nullable features by name; strings are categorical, numbers continuous."""

    @abstractmethod
    def estimator(self, row_count: int) -> Estimator:
        """Return the unfitted estimator; regularisation weakens as `row_count` grows."""

    @abstractmethod
    def prediction(self) -> Column:
        """Derive the prediction from the fitted model's output columns."""

    @abstractmethod
    def quality(self, train_df: DataFrame, scored_df: DataFrame) -> DataFrame:
        """Return `metric` and `value` for the model and a naive baseline; inputs need a `label`."""

    def train(self, silver: DataFrame) -> int:
        """Fit and save a model on all labelled rows, or save an empty pipeline if there are none.

        Rows with identical features and label are aggregated into one weighted example, so the
        cost per iteration does not grow with the number of shipments. Returns the iteration count.
        """
        features = self._feature_columns()
        labelled_df = self._labelled(silver).withColumns(features)
        examples_df = checkpoint(
            labelled_df.groupBy(*features, "label").count(), "examples"
        )
        row_count = examples_df.agg(F.sum("count")).first()[0]
        hasher = FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES,
            inputCols=list(features),
            outputCol="features",
        )
        stages = [hasher, self.estimator(row_count)] if row_count else []
        model = Pipeline(stages=stages).fit(examples_df)
        iterations = model.stages[-1].summary.totalIterations if row_count else 0
        if iterations >= _FIT_PARAMS["maxIter"]:
            raise ArithmeticError(
                f"The model did not converge in {iterations} iterations."
            )
        model.write().overwrite().save(self.model_path)
        return iterations

    def score(self, silver: DataFrame) -> DataFrame:
        """Add the saved model's prediction, which is never null."""
        model = PipelineModel.load(self.model_path)
        prediction = self.prediction() if model.stages else lit(self.fallback)
        scored_df = model.transform(silver.withColumns(self._feature_columns()))
        return scored_df.select(*silver.columns, prediction.alias(self.output))

    def backtest(self, silver: DataFrame, cutoff: date) -> DataFrame:
        """Train on shipments before `cutoff`, score the rest, and write the evaluation metrics."""
        train_df = silver.filter(col("shipment_date") < cutoff)
        self.train(train_df)
        scored_df = checkpoint(
            self.score(silver.filter(col("shipment_date") >= cutoff)), "scores"
        )
        metrics_df = self.quality(self._labelled(train_df), self._labelled(scored_df))
        materialize_parquet(metrics_df, self.quality_path)
        return scored_df

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn("label", self.label()).filter(col("label").isNotNull())

    def _feature_columns(self) -> dict[str, Column]:
        return {f"feature_{name}": value for name, value in self.features().items()}


class FailureRiskPredictor(Predictor):
    """Predict the probability that a delivery attempt fails."""

    output = "failure_probability"
    fallback = 0.5

    def label(self) -> Column:
        return when(has_status(FAILED), 1.0).when(has_status(DELIVERED), 0.0)

    def features(self) -> dict[str, Column]:
        month_angle = month("shipment_date") * (2 * math.pi / 12)
        return {
            "carrier": _normalize_text("carrier"),
            "origin": _normalize_text("origin"),
            "destination": _normalize_text("destination"),
            "destination_country": _country("destination"),
            "weekend": dayofweek("shipment_date").isin(1, 7),
            "season_sine": sin(month_angle),
            "season_cosine": cos(month_angle),
        }

    def estimator(self, row_count: int) -> Estimator:
        return LogisticRegression(regParam=20 / row_count, **_FIT_PARAMS)

    def prediction(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def quality(self, train_df: DataFrame, scored_df: DataFrame) -> DataFrame:
        """Compute ROC AUC for the model and a baseline of historical carrier failure rates."""
        failure_rates_df = ensure_size_stats(
            train_df.groupBy("carrier").agg(avg("label").alias("share")), "shares"
        )
        baseline = coalesce("share", train_df.agg(avg("label")).scalar())
        predictions_df = skewed_join(
            scored_df, failure_rates_df, ["carrier"], "left"
        ).select("label", col(self.output).alias("model"), baseline.alias("baseline"))
        # Round scores to five decimal places to bound the number of histogram bins to rank.
        bins_df = (
            predictions_df.unpivot("label", ["model", "baseline"], "scorer", "score")
            .groupBy("scorer", F.round("score", 5).alias("score"))
            .agg(
                F.sum("label").alias("failed"),
                F.sum(1 - col("label")).alias("delivered"),
            )
        )
        cumulative_delivered = F.sum("delivered").over(
            Window.partitionBy("scorer").orderBy("score")
        )
        ranked_df = bins_df.withColumn(
            "outranked", col("failed") * (cumulative_delivered - col("delivered") / 2)
        )
        auc = try_divide(F.sum("outranked"), F.sum("failed") * F.sum("delivered"))
        return ranked_df.groupBy("scorer").agg(
            lit("roc_area").alias("metric"), auc.alias("value")
        )


class TransitTimePredictor(Predictor):
    """Predict the number of days from dispatch to delivery.

    The label is log-transformed, so carrier and distance effects are multiplicative and the
    prediction stays near the median instead of being skewed by rare, very slow shipments.
    """

    output = "predicted_days"
    fallback = 0.0
    max_days = 60

    def label(self) -> Column:
        transit_days = datediff("delivery_date", "shipment_date")
        return when(
            has_status(DELIVERED) & transit_days.between(0, self.max_days),
            log1p(transit_days),
        )

    def features(self) -> dict[str, Column]:
        origin_country = _country("origin")
        destination_country = _country("destination")
        return {
            "carrier": _normalize_text("carrier"),
            "origin_country": origin_country,
            "destination_country": destination_country,
            "countries": concat(
                least(origin_country, destination_country),
                lit(","),
                greatest(origin_country, destination_country),
            ),
            "domestic": origin_country == destination_country,
            # Shipping cost is a proxy for distance; each band is 19% wider than the previous one.
            "cost_band": floor(log2("shipping_cost") * 4).cast("string"),
        }

    def estimator(self, row_count: int) -> Estimator:
        return LinearRegression(regParam=2 / row_count, solver="l-bfgs", **_FIT_PARAMS)

    def prediction(self) -> Column:
        return least(greatest(expm1("prediction"), lit(0.0)), lit(float(self.max_days)))

    def quality(self, train_df: DataFrame, scored_df: DataFrame) -> DataFrame:
        """Compute the mean absolute error in days for the model and a training-median baseline."""
        actual_days = F.round(expm1("label"))
        # An exact median is cheap: it keeps one count per distinct value, and there are at most 61.
        median_days = train_df.agg(median(actual_days)).scalar()
        errors_df = scored_df.select(
            F.abs(actual_days - col(self.output)).alias("model"),
            F.abs(actual_days - median_days).alias("baseline"),
        )
        by_scorer = errors_df.unpivot(
            [], ["model", "baseline"], "scorer", "error"
        ).groupBy("scorer")
        return by_scorer.agg(
            lit("mean_absolute_error").alias("metric"), avg("error").alias("value")
        )


def _normalize_text(column: str) -> Column:
    """Lowercase the column and remove spaces so that spelling variants match."""
    return replace(lower(column), lit(" "))


def _country(column: str) -> Column:
    return resolve_country(_normalize_text(column))
