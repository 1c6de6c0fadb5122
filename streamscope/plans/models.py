"""Learned baselines and simple forecasts over the telemetry.

All three are fitted with distributed aggregates (approximate quantiles, sums of
products, transition counts), never by collecting a series to one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.functions.columns import MINUTE_US
from streamscope.operators.timeseries import minute_firsts
from streamscope.plans.fleet import fleet_minute_totals_of
from streamscope.plans.listings import source_states
from streamscope.sources.tables import Tables

MAD_TO_SIGMA = 1.4826
ANOMALY_SCORE = 6.0


def anomaly_scores(series: DataFrame, keys: list[str], value: str, threshold: float = ANOMALY_SCORE,
                   accuracy: int = 1000) -> DataFrame:
    """Robust z-score of each point against its key's median and median absolute deviation.

    Median and MAD come from ``percentile_approx`` (mergeable sketches, partial aggregation
    per map task), so a server with a very long history costs one sketch, not one task's
    memory. Rare spikes of hundreds of times the usual value do not move the baseline.
    """
    med = series.groupBy(*keys).agg(F.percentile_approx(value, 0.5, accuracy).alias("baseline"),
                                    F.count(value).alias("points"))
    dev = series.join(med, keys).withColumn("_abs", F.abs(F.col(value) - F.col("baseline")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_abs", 0.5, accuracy).alias("mad"))
    scored = dev.join(mad, keys)
    scale = F.greatest(F.col("mad") * MAD_TO_SIGMA, F.lit(1e-9))
    score = (F.col(value) - F.col("baseline")) / scale
    return scored.select(*[c for c in series.columns], "baseline", "mad", "points", score.alias("score"),
                         (F.abs(score) > threshold).alias("anomalous"))


def server_anomaly_scores(spark: SparkSession, base: str, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Per on-demand and relay server minute: bandwidth, its learned baseline and a score."""
    t = Tables(spark, base)
    vod = minute_firsts(t.vod_server_stat, ["fleet", "server_id"], {"bandwidth": F.col("out_bw_bps")}).where(
        F.col("bandwidth").isNotNull())
    prt = minute_firsts(t.prt_server_stat.withColumn("fleet", F.lit("prt")), ["fleet", "server_id"],
                        {"bandwidth": F.col("send_bw_bps")}).where(F.col("bandwidth").isNotNull())
    series = vod.unionByName(prt)
    return anomaly_scores(series, ["fleet", "server_id"], "bandwidth", threshold).select(
        "fleet", "server_id", "minute", "bandwidth", "baseline", "mad", "score", "anomalous")


def linear_forecast(series: DataFrame, keys: list[str], value: str, horizon: int, history: int | None = None) -> DataFrame:
    """Least-squares line through each key's minutes (the last ``history``, if given), extended ``horizon``
    minutes past its last minute, with a band of two residual standard deviations.
    The fit needs only five sums per key."""
    last = series.groupBy(*keys).agg(F.max("minute").alias("_last"))
    x = (F.unix_micros("minute") - F.unix_micros("_last")) / F.lit(MINUTE_US)
    recent = series.join(last, keys).withColumn("_x", x)
    if history is not None:
        recent = recent.where(F.col("_x") > -history)
    sums = recent.groupBy(*keys, "_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_x").alias("sx"), F.sum(value).alias("sy"),
        F.sum(F.col("_x") * F.col("_x")).alias("sxx"), F.sum(F.col("_x") * F.col(value)).alias("sxy"))
    det = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(det != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / det).otherwise(F.lit(0.0))
    fit = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    resid = recent.join(fit.select(*keys, "slope", "intercept"), keys).groupBy(*keys).agg(
        F.sqrt(F.avg(F.pow(F.col(value) - (F.col("intercept") + F.col("slope") * F.col("_x")), 2))).alias("rmse"))
    model = fit.join(resid, keys)
    ahead = model.select(*keys, "_last", "slope", "intercept", "rmse", "n",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    pred = F.col("intercept") + F.col("slope") * F.col("_h")
    return ahead.select(
        *keys,
        F.timestamp_micros(F.unix_micros("_last") + F.col("_h") * F.lit(MINUTE_US)).alias("minute"),
        pred.alias("forecast"), (pred - 2 * F.col("rmse")).alias("lower"), (pred + 2 * F.col("rmse")).alias("upper"),
        F.col("n").alias("fitted_minutes"))


def fleet_bandwidth_forecast(spark: SparkSession, base: str, horizon: int = 30,
                             history: int | None = None) -> DataFrame:
    """Per fleet, forecast minute bandwidth totals (Gbps) for the next ``horizon`` minutes,
    from the whole series or its last ``history`` minutes."""
    totals = fleet_minute_totals_of(Tables(spark, base).vod_server_stat).where(F.col("bandwidth_gbps").isNotNull())
    # Spikes of a single server would swing a least-squares line; fit on the normal minutes.
    normal = anomaly_scores(totals.select("fleet", "minute", "bandwidth_gbps"), ["fleet"], "bandwidth_gbps").where(
        ~F.col("anomalous")).select("fleet", "minute", "bandwidth_gbps")
    f = linear_forecast(normal, ["fleet"], "bandwidth_gbps", horizon, history)
    return f.select("fleet", "minute", F.col("forecast").alias("forecast_gbps"), F.col("lower").alias("lower_gbps"),
                    F.col("upper").alias("upper_gbps"), "fitted_minutes")


def transition_rates(states: DataFrame, prior: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """(per-source rates, fleet-wide rates) of turning dead next given dead or alive now,
    from consecutive listings holding the source. Per-source rates shrink towards the
    fleet-wide ones with ``prior`` pseudo-observations."""
    w = Window.partitionBy("source_name").orderBy("fetched_at", "listing_id")
    pairs = states.withColumn("_next", F.lead("dead").over(w)).where(F.col("_next").isNotNull())
    glob = pairs.groupBy("dead").agg(F.avg(F.col("_next").cast("double")).alias("p_global"))
    per = pairs.groupBy("source_name", "dead").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_next").cast("double")).alias("k"))
    # ``glob`` has one row per state (dead or not): two rows at most.
    rates = per.join(F.broadcast(glob), "dead").select(
        "source_name", "dead", ((F.col("k") + F.lit(prior) * F.col("p_global")) / (F.col("n") + F.lit(prior))).alias("p"))
    return rates, glob


def predict_dead_next(states: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per source: its latest state and the probability that it is dead in its next listing."""
    rates, glob = transition_rates(states)
    w = Window.partitionBy("source_name").orderBy(F.col("fetched_at").desc(), F.col("listing_id").desc())
    latest = states.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    out = latest.join(rates, ["source_name", "dead"], "left").join(
        F.broadcast(glob.withColumnRenamed("p_global", "_pg")), "dead", "left")
    p = F.coalesce(F.col("p"), F.col("_pg"), F.lit(0.0))
    return out.select("source_name", F.col("listing_id").alias("last_listing_id"), F.col("fetched_at").alias("last_seen"),
                      F.col("dead").alias("dead_now"), p.alias("p_dead_next"), (p >= threshold).alias("predicted_dead"))


def dead_source_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Which sources are likely dead in their next listing, from their listing history."""
    return predict_dead_next(source_states(Tables(spark, base).source_listings))
