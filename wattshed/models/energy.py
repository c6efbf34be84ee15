"""Predict a session's energy from its duration, socket and user."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import MINUTE, epoch_micros
from wattshed.models.pooling import smoothed_mean
from wattshed.operators.lookups import lookup
from wattshed.session import materialize
from wattshed.sources.feeds import Feeds, Source, open_feeds

# Rollup order: sessions are grouped by the first one, two or all three of these columns.
_FEATURE_COLUMNS = ("length_class", "current_type", "power_class")
_MIN_SESSIONS_PER_CLASS = 5
_USER_PRIOR_SESSIONS = 1.0
_MAX_USER_RATIO = 2.5


def session_traits(feeds: Feeds) -> DataFrame:
    """Build features for sessions with a non-negative duration, binning duration and socket power on log scales."""
    sessions = views.sessions(feeds).where(F.col("end") >= F.col("start"))
    return lookup(sessions, views.sockets(feeds), "evse_id").select(
        "session_id",
        "user_id",
        "start",
        "energy_kwh",
        F.floor(3 * F.log2(1 + (F.col("end") - F.col("start")) / MINUTE)).alias(
            "length_class"
        ),
        F.coalesce("current_type", F.lit("unknown")).alias("current_type"),
        F.coalesce(F.floor(2 * F.log2("max_power_w")), F.lit(0)).alias("power_class"),
    )


def _with_typical_kwh(sessions: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Add ``typical_kwh``, the median energy of the most specific class with enough training sessions."""
    # The global median (depth 0) is the fallback, so every session matches a class.
    sessions = sessions.withColumn("typical_kwh", F.lit(0.0))
    for depth in range(len(_FEATURE_COLUMNS) + 1):
        join_keys = ["depth", *_FEATURE_COLUMNS[:depth]]
        joined_df = lookup(
            sessions.withColumn("depth", F.lit(depth)),
            medians_df.select(*join_keys, "median"),
            join_keys,
        )
        sessions = joined_df.withColumn(
            "typical_kwh", F.coalesce("median", "typical_kwh")
        ).drop("depth", "median")
    return sessions


@dataclass(frozen=True)
class EnergyModel:
    """Predicts energy as the session class's median times a per-user factor for vehicle and charging habits.

    Medians minimize the absolute error and are robust to inflated totals.
    """

    medians: DataFrame
    user_factors: DataFrame

    @classmethod
    def fit(cls, sessions: DataFrame) -> EnergyModel:
        rollup_df = sessions.rollup(*_FEATURE_COLUMNS).agg(
            (len(_FEATURE_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("size"),
            F.percentile_approx("energy_kwh", 0.5, 500).alias("median"),
        )
        medians_df = materialize(
            rollup_df.where(
                (F.col("size") >= _MIN_SESSIONS_PER_CLASS) | (F.col("depth") == 0)
            ),
            "medians",
        )
        baseline_df = _with_typical_kwh(sessions, medians_df).where(
            F.col("typical_kwh") > 0
        )
        capped_ratio = F.least(
            F.col("energy_kwh") / F.col("typical_kwh"), F.lit(_MAX_USER_RATIO)
        )
        user_factor = smoothed_mean(
            F.sum(capped_ratio), F.count("*"), 1.0, _USER_PRIOR_SESSIONS
        )
        return cls(
            medians_df, baseline_df.groupBy("user_id").agg(user_factor.alias("factor"))
        )

    def predict(self, sessions: DataFrame) -> DataFrame:
        """Add ``predicted_kwh`` to the output of `session_traits`."""
        joined_df = lookup(
            _with_typical_kwh(sessions, self.medians), self.user_factors, "user_id"
        )
        predicted_kwh = F.col("typical_kwh") * F.coalesce("factor", F.lit(1.0))
        return joined_df.select(*sessions.columns, predicted_kwh.alias("predicted_kwh"))


def session_energy_model(
    spark: SparkSession, source: Source, train_before: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict energy for sessions where it is missing and, for validation, for those after the training period."""
    features_df = materialize(
        session_traits(open_feeds(spark, source)), "session-traits"
    )
    in_train_period = F.col("start") < epoch_micros(train_before)
    model = EnergyModel.fit(
        features_df.where(in_train_period & (F.col("energy_kwh") >= 0))
    )
    predictions_df = model.predict(
        features_df.where(~in_train_period | F.col("energy_kwh").isNull())
    )
    return predictions_df.selectExpr(
        "session_id", "energy_kwh AS actual_kwh", "predicted_kwh"
    )
