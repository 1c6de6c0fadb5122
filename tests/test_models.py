"""Sanity of the learned baselines on made-up series with known answers."""

from datetime import datetime, timedelta, timezone

from streamscope.plans import models

UTC = timezone.utc
T0 = datetime(2024, 6, 3, 0, 0, tzinfo=UTC)


def test_anomaly_score_flags_an_injected_spike(spark):
    # Made-up minute series: small noise around 100, one spike of 500 times the level.
    rows = [("a", T0 + timedelta(minutes=i), 100.0 + (i % 5)) for i in range(60)]
    rows[30] = ("a", T0 + timedelta(minutes=30), 50_000.0)
    df = spark.createDataFrame(rows, "server_id string, minute timestamp, v double")
    scored = models.anomaly_scores(df, ["server_id"], "v").collect()
    flagged = [r.minute for r in scored if r.anomalous]
    assert flagged == [datetime(2024, 6, 3, 0, 30)]
    assert abs(scored[0].baseline - 102.0) <= 1.0


def test_linear_forecast_recovers_a_trend(spark):
    rows = [("f", T0 + timedelta(minutes=i), 10.0 + 0.5 * i) for i in range(90)]
    df = spark.createDataFrame(rows, "fleet string, minute timestamp, v double")
    out = models.linear_forecast(df, ["fleet"], "v", horizon=30, history=60).orderBy("minute").collect()
    assert len(out) == 30
    assert abs(out[0].forecast - (10.0 + 0.5 * 90)) < 1e-6
    assert abs(out[-1].forecast - (10.0 + 0.5 * 119)) < 1e-6
    assert all(r.lower <= r.forecast <= r.upper for r in out)


def test_dead_prediction_follows_transition_rates(spark):
    # Made-up listing history: source "s" alternates dead and alive, "k" is always dead.
    rows = []
    for i in range(10):
        t = T0 + timedelta(minutes=10 * i)
        rows.append(("s", i, t, i % 2 == 0))
        rows.append(("k", i, t, True))
    states = spark.createDataFrame(rows, "source_name string, listing_id long, fetched_at timestamp, dead boolean")
    got = {r.source_name: r for r in models.predict_dead_next(states).collect()}
    assert got["k"].predicted_dead and got["k"].dead_now
    assert not got["s"].dead_now and got["s"].predicted_dead
