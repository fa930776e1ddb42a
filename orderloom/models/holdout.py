"""Shared model utilities: time-based holdout splits, classifier training and persistence, and evaluation metrics."""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.plans.enrichment import filter_dated_orders
from orderloom.runtime import filesystem
from orderloom.runtime.scratch import materialize_with_metric, create_local_df
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Models fall back to predicting the mean if either class has fewer examples than this.
MIN_EXAMPLES = 10
PRIOR_STRENGTH = 30
_CONSTANT_FILE = "constant_probability"


@dataclass(frozen=True)
class HoldoutSplit:
    """Train/holdout split of dated orders, with the cutoff ``days`` before the latest order date."""

    orders: DataFrame
    latest: datetime.date | None
    days: int

    @classmethod
    def of(cls, silver: DataFrame, days: int) -> HoldoutSplit:
        """Split Silver rows. Pass only the columns that the model needs, since they are materialized."""
        return cls(
            *materialize_with_metric(filter_dated_orders(silver), F.max("order_date")),
            days,
        )

    @property
    def cutoff(self) -> Column:
        """The last date of the training period."""
        return F.date_sub(F.lit(self.latest).cast("date"), self.days)

    @property
    def past(self) -> DataFrame:
        """The training set: orders on or before the cutoff."""
        return self.orders.filter(F.col("order_date") <= self.cutoff)

    @property
    def future(self) -> DataFrame:
        """The holdout set: orders after the cutoff."""
        return self.orders.filter(F.col("order_date") > self.cutoff)


def get_model_dir(warehouse: Warehouse, model_name: str, is_new: bool = False) -> str:
    """Return the directory of a model's latest version, or its next if ``is_new``. Versions start at 1 and are all kept."""
    base_dir = f"{warehouse.location}/_models/{model_name}"
    return f"{base_dir}/{filesystem.count_entries(warehouse.spark, base_dir) + is_new}"


def train_and_score(
    train_df: DataFrame, test_df: DataFrame, warehouse: Warehouse, model_name: str
) -> DataFrame:
    """Train and save a classifier, then add its predicted probability to ``test_df`` as column ``model_name``.

    ``train_df`` needs ``features``, ``label`` and ``weight``, the number of identical examples each row represents.
    """
    count_aggs = [
        F.zeroifnull(F.sum(weight))
        for weight in (F.col("weight"), F.col("weight") * F.col("label"))
    ]
    example_count, positive_count = train_df.agg(*count_aggs).first()
    model_dir = get_model_dir(warehouse, model_name, is_new=True)
    if min(positive_count, example_count - positive_count) < MIN_EXAMPLES:
        filesystem.write_text(
            warehouse.spark,
            f"{model_dir}/{_CONSTANT_FILE}",
            str((positive_count + 1) / (example_count + 2)),
        )
    else:
        # Regularization weakens as the training set grows, like a fixed prior on the coefficients.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=PRIOR_STRENGTH / example_count,
            maxIter=30,
            tol=1e-4,
        )
        estimator.fit(train_df).save(model_dir)
    return score_with_saved_model(test_df, warehouse, model_name)


def score_with_saved_model(
    df: DataFrame, warehouse: Warehouse, model_name: str
) -> DataFrame:
    """Score ``features`` with the model's latest saved version and add the probability as column ``model_name``."""
    model_dir = get_model_dir(warehouse, model_name)
    if filesystem.exists(
        warehouse.spark, constant_path := f"{model_dir}/{_CONSTANT_FILE}"
    ):
        return df.withColumn(
            model_name,
            F.lit(float(filesystem.read_text(warehouse.spark, constant_path))),
        )
    scored = LogisticRegressionModel.load(model_dir).transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(model_name)
    )


def report_metrics(
    warehouse: Warehouse, model_name: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's holdout metrics and write them to the ``<model_name>_quality`` table."""
    log.info("quality of %s: %s", model_name, metrics)
    rows = [
        (metric, None if value is None else float(value))
        for metric, value in metrics.items()
    ]
    warehouse.replace(
        f"{model_name}_quality",
        create_local_df(warehouse.spark, rows, "metric string, value double").coalesce(
            1
        ),
    )


def report_classifier(
    scored: DataFrame, label_col: str, warehouse: Warehouse, model_name: str
) -> None:
    """Report ROC AUC and predicted vs. observed rates for probability column ``model_name`` and boolean ``label_col``."""
    predictions = scored.select(
        model_name, F.col(label_col).cast("double").alias("label")
    )
    row_count, observed, predicted = predictions.agg(
        F.count("*"), F.avg("label"), F.avg(model_name)
    ).first()
    has_both_classes = row_count > 0 and 0 < observed < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=model_name).evaluate(predictions)
        if has_both_classes
        else None
    )
    metrics = {
        "rows": row_count,
        "observed_rate": observed,
        "predicted_rate": predicted,
        "area_under_roc": auc,
    }
    report_metrics(warehouse, model_name, metrics)
