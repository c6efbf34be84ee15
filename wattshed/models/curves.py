"""Detect charging curves that are anomalous for their socket type.

Each session's readings are first downsampled to a fixed number of stages by averaging, so downstream steps
process at most a dozen rows per session regardless of its reading count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import HOUR
from wattshed.operators.lookups import lookup
from wattshed.session import materialize, materialize_for_join
from wattshed.sources.feeds import Feeds, Source, open_feeds

STAGES = 12
# Target number of readings sorted per task, and the reading count above which a session is treated as skewed.
READINGS_PER_TASK = 250_000
CROWDED_SESSION = 25_000
# Minimum standard deviation per symptom, so that noise in a low-variance group isn't flagged.
_SYMPTOMS = {
    "counter_fell": 0.02,
    "too_fast": 0.3,
    "power_mismatch": 0.08,
    "odd_shape": 0.05,
}
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_QUARTILE_RANGE = 1.349


def _prepare_readings(feeds: Feeds) -> DataFrame:
    """Return all readings, marking those with no energy value as invalid by setting ``at`` to null."""
    return views.readings(feeds).withColumn(
        "at", F.when(F.col("kwh").isNotNull(), F.col("at"))
    )


def metered_sessions(feeds: Feeds) -> DataFrame:
    """Return the ``socket_kind`` (e.g. ``DC 50 kW``) and time range of every session with readings.

    Sessions missing from the sessions feed are included. The ``start`` to ``end`` range is extended to cover all
    valid readings, which also gives open sessions an end time. ``from_zero`` indicates that the range begins at
    the session start, when the energy counter was zero. ``reading_count`` includes invalid readings.
    """
    rating = F.concat(
        F.round(F.col("max_power_w") / 1000).try_cast("bigint").cast("string"),
        F.lit(" kW"),
    )
    socket_kind = F.concat_ws(
        " ",
        F.coalesce("current_type", F.lit("unknown")),
        F.when(F.col("max_power_w") > 0, rating),
    )
    reading_stats = (
        _prepare_readings(feeds)
        .groupBy("session_id")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.count("*").alias("reading_count"),
        )
    )
    return lookup(
        reading_stats.join(views.sessions(feeds), "session_id", "left"),
        views.sockets(feeds),
        "evse_id",
    ).select(
        "session_id",
        socket_kind.alias("socket_kind"),
        F.least("start", "first").alias("start"),
        F.greatest("end", "last").alias("end"),
        (F.col("start") <= F.col("first")).alias("from_zero"),
        "reading_count",
    )


def charging_curves(feeds: Feeds, sessions: DataFrame) -> DataFrame:
    """Compute the per-stage ``share`` of peak energy, charging rate and power for each of the `metered_sessions`.

    ``rate_kw`` is derived from the energy counter's change since the previous stage, while ``power_kw`` is
    reported by the meter. ``share_lost`` measures any counter decrease since the previous stage or within this one.

    A stuck session can account for a large fraction of all readings, so skewed sessions are aggregated map-side.
    The remaining readings are repartitioned by session, with the partition count scaled to their volume.
    """
    readings = _prepare_readings(feeds)
    is_skewed = F.col("reading_count") > CROWDED_SESSION
    skewed_sessions = materialize_for_join(
        sessions.where(is_skewed), "crowded-sessions"
    )
    regular_sessions = sessions.where(~is_skewed)
    num_partitions = (
        1
        + (regular_sessions.agg(F.sum("reading_count")).first()[0] or 0)
        // READINGS_PER_TASK
    )
    regular_readings = readings.join(
        skewed_sessions, "session_id", "left_anti"
    ).repartition(num_partitions, "session_id")
    regular_curves = _build_curves(
        regular_readings.join(
            regular_sessions.repartition(num_partitions, "session_id"), "session_id"
        )
    )
    return regular_curves.unionByName(
        _build_curves(lookup(readings, skewed_sessions, "session_id", "inner"))
    )


def _build_curves(readings: DataFrame) -> DataFrame:
    """Build the `charging_curves` output from readings already joined to their sessions."""
    elapsed = F.col("at") - F.col("start")
    stage = F.greatest(
        F.ceil(F.try_divide(elapsed, F.col("end") - F.col("start")) * STAGES), F.lit(1)
    )
    stages = (
        readings.groupBy(
            "session_id",
            F.when(elapsed.isNotNull(), stage).alias("stage"),
            "socket_kind",
            "from_zero",
        ).agg(
            F.avg(elapsed / HOUR).alias("hours"),
            F.avg("kwh").alias("kwh"),
            F.avg("power_kw").alias("power_kw"),
            (F.max("kwh") - F.max(F.struct("at", "kwh"))["kwh"]).alias("fall"),
        )
        # Filter after aggregating to avoid parsing each timestamp twice.
        .where(F.col("hours").isNotNull())
    )
    session_window = Window.partitionBy("session_id")

    def compute_delta(column: str) -> Column:
        return F.col(column) - F.coalesce(
            F.lag(column).over(session_window.orderBy("stage")),
            F.when(F.col("from_zero"), 0.0),
        )

    peak_kwh = F.greatest(F.max("kwh").over(session_window), F.lit(1e-3))
    return stages.select(
        "session_id",
        "socket_kind",
        "stage",
        (F.col("kwh") / peak_kwh).alias("share"),
        (F.greatest(-compute_delta("kwh"), "fall") / peak_kwh).alias("share_lost"),
        F.try_divide(compute_delta("kwh"), compute_delta("hours")).alias("rate_kw"),
        "power_kw",
    )


def usual_curves(curves: DataFrame) -> DataFrame:
    """Compute baseline curves: the median cumulative energy share per socket type and stage."""
    return curves.groupBy("socket_kind", "stage").agg(
        F.percentile_approx("share", 0.5, 500).alias("usual_share")
    )


def _compute_anomaly_features(curves: DataFrame) -> DataFrame:
    log_max_rate = F.when(
        F.count("rate_kw") > 0, F.log1p(F.greatest(F.max("rate_kw"), F.lit(0.0)))
    )
    log_max_power = F.when(F.max("power_kw") > 0, F.log1p(F.max("power_kw")))
    return (
        lookup(
            curves,
            materialize_for_join(usual_curves(curves), "usual-curves"),
            ["socket_kind", "stage"],
            "inner",
        )
        .groupBy("session_id")
        .agg(
            F.count("*").alias("stage_count"),
            F.max("share_lost").alias("counter_fell"),
            log_max_rate.alias("too_fast"),
            F.abs(log_max_rate - log_max_power).alias("power_mismatch"),
            F.sqrt(F.avg(F.pow(F.col("share") - F.col("usual_share"), 2))).alias(
                "odd_shape"
            ),
        )
    )


def _robust_z_score(symptom: str) -> Column:
    """Return a symptom's robust z-score, using the median and IQR for the socket type."""
    q1, median, q3 = (F.col(f"{symptom}_quartiles")[n] for n in range(3))
    return (F.col(symptom) - median) / F.greatest(
        (q3 - q1) / _QUARTILE_RANGE, F.lit(_SYMPTOMS[symptom])
    )


def charging_curve_anomalies(
    spark: SparkSession, source: Source, threshold: float = 5.0
) -> DataFrame:
    """Score the charging curve of every session with readings and flag anomalies.

    ``score`` is the highest robust z-score across the session's symptoms. If it exceeds `threshold`, that symptom
    is reported: a counter decrease, an excessive rate for the socket type, a mismatch with the reported power, or
    an unusual curve shape. ``stage_count`` is the number of stages with data; sessions with none score 0.
    """
    feeds = open_feeds(spark, source)
    sessions = materialize(metered_sessions(feeds), "metered-sessions")
    curves = materialize(charging_curves(feeds, sessions), "curves")
    features = materialize(
        sessions.join(_compute_anomaly_features(curves), "session_id", "left"),
        "symptoms",
    )
    quartiles = features.groupBy("socket_kind").agg(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75], 500).alias(f"{name}_quartiles")
            for name in _SYMPTOMS
        )
    )
    top_symptom = F.greatest(
        *(
            F.struct(_robust_z_score(name).alias("score"), F.lit(name).alias("symptom"))
            for name in _SYMPTOMS
        )
    )
    score = F.coalesce("worst.score", F.lit(0.0))
    is_anomaly = score > threshold
    return (
        lookup(
            features, materialize_for_join(quartiles, "norms"), "socket_kind", "inner"
        )
        .withColumn("worst", top_symptom)
        .select(
            "session_id",
            "socket_kind",
            F.coalesce("stage_count", F.lit(0)).alias("stage_count"),
            F.round(score, 3).alias("score"),
            is_anomaly.alias("is_anomaly"),
            F.when(is_anomaly, F.col("worst.symptom")).alias("symptom"),
        )
    )
