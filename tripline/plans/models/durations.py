"""Train and apply duration models for green taxi trips."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import epoch_micros, timestamp_literal
from tripline.operators.user_code import Model, score_batches
from tripline.schemas import NUMBER, LONG, layout
from tripline.session import new_scratch_path
from tripline.sources.dataset import read_table
from tripline.sources.tables import store

log = logging.getLogger(__name__)

PICKUP_COLUMN = "lpep_pickup_datetime"
FEATURE_COLUMNS = (
    "vendorid",
    PICKUP_COLUMN,
    "pulocationid",
    "dolocationid",
    "trip_distance",
)
BASELINE_MINUTES_PER_MILE = 5

# Time slots 0-23 are weekday hours and 24-47 are weekend hours; 48 is for null pickup times.
UNKNOWN_SLOT = 48

# Weight of the prior, in trips, when shrinking each slot's pace towards the overall pace.
PRIOR_TRIPS = 5

_MODEL_SCHEMA = layout(slot=LONG, pace=NUMBER, exponent=NUMBER)


def stand_in_model(features: pd.DataFrame) -> pd.Series:
    """Predict duration at a fixed pace, as the baseline for evaluating trained models."""
    return features["trip_distance"] * BASELINE_MINUTES_PER_MILE


@dataclass(frozen=True)
class DurationModel:
    """Power-law model ``minutes = pace * miles ** exponent``, with one pace per time slot.

    The exponent is below 1 when long trips use faster roads.
    """

    paces: tuple[float, ...] = (BASELINE_MINUTES_PER_MILE,) * (UNKNOWN_SLOT + 1)
    exponent: float = 1.0

    def __call__(self, features: pd.DataFrame) -> np.ndarray:
        pickup = features[PICKUP_COLUMN].dt
        slots = (
            (pickup.hour + 24 * (pickup.weekday >= 5)).fillna(UNKNOWN_SLOT).astype(int)
        )
        return (
            np.take(self.paces, slots)
            * features["trip_distance"].to_numpy() ** self.exponent
        )

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit a log-log least-squares regression to the output of ``prepare_labelled_trips``.

        A single aggregation computes the moments per slot. Empty input yields the baseline model.
        """
        is_weekend = (F.weekday(PICKUP_COLUMN) >= 5).cast("int")
        slot = F.coalesce(F.hour(PICKUP_COLUMN) + 24 * is_weekend, F.lit(UNKNOWN_SLOT))
        x = F.log("trip_distance")
        y = F.log("actual_minutes")
        moments_df = trips.groupBy(slot).agg(
            F.count("*"), F.avg(x), F.avg(y), F.regr_sxx(y, x), F.regr_sxy(y, x)
        )
        slots, counts, mean_x, mean_y, sxx, sxy = (
            np.array(moments_df.collect(), float).reshape(-1, 6).T
        )
        if not len(slots):
            return cls()
        # A unit ridge penalty shrinks the exponent towards 1 to avoid overfitting a few similar trips.
        exponent = (sxy.sum() + 1) / (sxx.sum() + 1)
        slot_intercepts = mean_y - exponent * mean_x
        global_intercept = np.average(slot_intercepts, weights=counts)
        log_paces = np.full(UNKNOWN_SLOT + 1, global_intercept)
        log_paces[slots.astype(int)] += (
            (slot_intercepts - global_intercept) * counts / (counts + PRIOR_TRIPS)
        )
        # Round off floating-point noise that depends on the summation order.
        return cls(
            tuple(np.exp(log_paces).round(6).tolist()), round(float(exponent), 6)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per slot."""
        model_data = {
            "slot": range(len(self.paces)),
            "pace": self.paces,
            "exponent": self.exponent,
        }
        store(
            spark.createDataFrame(
                pa.table(pd.DataFrame(model_data)), _MODEL_SCHEMA
            ).coalesce(1),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        """Load a model written by ``save``."""
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        return cls(tuple(row.pace for row in rows), rows[0].exponent)


def prepare_labelled_trips(trips: DataFrame) -> DataFrame:
    """Return features and ``actual_minutes`` for trips with a plausible distance and duration."""
    duration_minutes = (
        epoch_micros(F.col("lpep_dropoff_datetime"))
        - epoch_micros(F.col(PICKUP_COLUMN))
    ) / 60e6
    return trips.select(
        *FEATURE_COLUMNS, duration_minutes.alias("actual_minutes")
    ).where(
        "trip_distance > 0 AND trip_distance < 100 AND actual_minutes BETWEEN 1 AND 180"
    )


def predict_durations(trips: DataFrame, model: Model = stand_in_model) -> DataFrame:
    """Return each trip's features and its ``predicted_duration`` from ``model``."""
    return score_batches(
        trips.select(*FEATURE_COLUMNS), model, FEATURE_COLUMNS, "predicted_duration"
    )


def compute_mean_absolute_errors(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error in minutes of the ``model`` and the ``stand_in`` baseline."""
    predictions = {
        "model": F.col("predicted_minutes"),
        "stand_in": F.col("trip_distance") * BASELINE_MINUTES_PER_MILE,
    }
    mae_exprs = (
        F.avg(F.abs(pred - F.col("actual_minutes"))).alias(name)
        for name, pred in predictions.items()
    )
    return scored_df.agg(*mae_exprs).first().asDict()


def train_and_evaluate(
    trips: DataFrame, folder: str, split: date = date(2020, 1, 1)
) -> DataFrame:
    """Train on pickups before ``split`` and return the scored holdout set of later trips.
    Writes the ``model`` and ``scored`` tables and logs the MAE of the model and the baseline.
    """
    spark = trips.sparkSession
    labelled_df = prepare_labelled_trips(trips)
    is_training = F.col(PICKUP_COLUMN) < timestamp_literal(split)
    model = DurationModel.fit(labelled_df.where(is_training))
    model.save(spark, f"{folder}/model")
    holdout_df = score_batches(
        labelled_df.where(~is_training), model, FEATURE_COLUMNS, "predicted_minutes"
    )
    scored_df = store(holdout_df, f"{folder}/scored")
    log.info(
        "mean absolute error in minutes: %s", compute_mean_absolute_errors(scored_df)
    )
    return scored_df


def score_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of every green trip with the baseline model."""
    return predict_durations(read_table(spark, data_dir, "green_trips"))


def train_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on green trips before 2020 and evaluate it on later trips."""
    trips_df = read_table(spark, data_dir, "green_trips")
    return train_and_evaluate(trips_df, new_scratch_path(spark, "duration-model"))
