"""Next-period forecast with a linear trend and calendar-month effects, fitted per key without a solver.

The model y = a + b t + c_m (one effect per calendar month m but January) is ordinary least squares with a separate
intercept per calendar month and a common slope. Its closed form needs only grouped sums: with means taken within
each (key, month), slope b = sum((t - tbar_m)(y - ybar_m)) / sum((t - tbar_m)^2), and the fitted value at a target
(t*, m*) is ybar_m* + b (t* - tbar_m*). Residuals are (y - ybar_m) - b (t - tbar_m), and the band uses their sample
standard deviation (0 for a single month).

The fit is not unique when no calendar month occurs twice (the denominator is 0); the forecast is then NULL, as it is
when the target's calendar month never occurs. Everything is a groupBy/join on the key, so any number of series fit in
parallel and no series is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seasonal_trend_fit(series: DataFrame, targets: DataFrame, key: str = "key") -> DataFrame:
    """Fit every series and evaluate it at its target.

    series: key, t (int), m (calendar month 1..12), y (double) - one row per key and t.
    targets: key, target_t, target_m.
    Returns key, forecast, low, high, residual_sd, slope, months_used.
    """
    s = series.select(key, F.col("t").cast("double").alias("t"), "m", F.col("y").cast("double").alias("y"))
    means = s.groupBy(key, "m").agg(F.avg("t").alias("tbar"), F.avg("y").alias("ybar"))
    centred = s.join(means, [key, "m"], "inner").select(
        key, (F.col("t") - F.col("tbar")).alias("dt"), (F.col("y") - F.col("ybar")).alias("dy")
    )
    sums = centred.groupBy(key).agg(
        F.sum(F.col("dt") * F.col("dt")).alias("sxx"),
        F.sum(F.col("dt") * F.col("dy")).alias("sxy"),
        F.count(F.lit(1)).alias("months_used"),
    )
    slope = sums.select(
        key, "months_used", F.when(F.col("sxx") > 1e-12, F.col("sxy") / F.col("sxx")).alias("slope")
    )
    resid = centred.join(slope, key, "inner").groupBy(key).agg(
        F.stddev_samp(F.col("dy") - F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("dt")).alias("_sd"),
        F.count(F.lit(1)).alias("_n"),
    )
    tm = targets.select(key, F.col("target_t").cast("double").alias("target_t"), F.col("target_m").alias("m"))
    at_target = tm.join(means, [key, "m"], "left").select(key, "target_t", "tbar", "ybar")
    out = slope.join(resid, key, "inner").join(at_target, key, "left")
    sd = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.col("_sd"))
    forecast = F.when(
        F.col("slope").isNotNull() & F.col("ybar").isNotNull(),
        F.col("ybar") + F.col("slope") * (F.col("target_t") - F.col("tbar")),
    )
    return out.select(
        key,
        forecast.alias("forecast"),
        (forecast - F.lit(1.96) * sd).alias("low"),
        (forecast + F.lit(1.96) * sd).alias("high"),
        # Least-squares residuals are unique even when the coefficients are not, so the spread is always defined.
        sd.alias("residual_sd"),
        "slope",
        F.col("months_used").cast("int").alias("months_used"),
    )
