"""Monthly forecasts per project from a least-squares trend over all months.

Series: one value per project (and currency, for money) per month, dense from
the project's first month to the last month in the data. A month with no lines
(or no emissions) counts as 0, so a project that stopped is forecast from its
zeros, not from its last busy month.

Money counts in the month in which the usage happened, not in the one that
invoiced it, so lines that are invoiced late don't end every series in months
with next to nothing. A last month without usage on its last day is
unfinished and left out.

Model: an ordinary least-squares line through all months of each series, fitted with Spark's regression aggregates (``regr_slope``,
``regr_intercept``, ``regr_sxx``, ...) in one grouped aggregation. Lines are
first summed to one row per project and month, so no group ever holds more
rows than there are months, however hot a project is. The forecast h months
ahead is the line's value there; the band is the usual prediction interval of
a fitted line at 80% (z = 1.2816), from the residual standard error. With one
month of history the forecast is flat and the band NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.functions import exact, line_net, round3
from greenledger.functions.dates import month_start_utc, utc_date
from greenledger.sources.stored import landed

Z80 = 1.2816


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def dense_series(values: DataFrame, keys: list[str], last_month) -> DataFrame:
    """Fill each key's months from its first to ``last_month`` (a date), missing months as 0."""
    firsts = values.groupBy(*keys).agg(F.min("usage_month").alias("_first"))
    grid = firsts.select(
        *keys,
        F.explode(F.sequence(F.col("_first"), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("usage_month"),
    )
    g, v = grid.alias("g"), values.alias("v")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys] + [
        F.col("g.usage_month") == F.col("v.usage_month")
    ]
    joined = g.join(v, on=cond, how="left")
    return joined.select(
        *[F.col(f"g.{k}").alias(k) for k in keys],
        F.col("g.usage_month").alias("usage_month"),
        F.coalesce(F.col("v.value"), F.lit(0.0)).alias("value"),
    )


def trend_forecast(
    values: DataFrame, keys: list[str], horizon: int = 3, floor: float | None = None
) -> DataFrame:
    """Forecast ``value`` per key for the ``horizon`` months after the last month in ``values``.

    ``values`` has ``keys``, ``usage_month`` (first of month) and ``value``
    (double), at most one row per key and month. ``floor`` clips forecasts and
    bands from below (0 for quantities that cannot be negative).
    """
    values = landed(values, "monthly-series")
    last_month = values.agg(F.max("usage_month")).first()[0]
    if last_month is None:
        return values.sparkSession.createDataFrame(
            [], ", ".join([f"`{k}` string" for k in keys]) + ", forecast_month date, horizon int, forecast double, "
            "lower double, upper double, fit_months bigint, slope double"
        )
    series = dense_series(values, keys, last_month).withColumn("x", _month_index(F.col("usage_month")).cast("double"))
    last_x = float(last_month.year * 12 + last_month.month)
    y, x = F.col("value"), F.col("x")
    fit = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fit_months"),
        F.regr_slope(y, x).alias("_b"),
        F.regr_intercept(y, x).alias("_a"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_xbar"),
        F.avg(y).alias("_ybar"),
    )
    n = F.col("fit_months")
    slope = F.coalesce(F.col("_b"), F.lit(0.0))
    intercept = F.coalesce(F.col("_a"), F.col("_ybar"))
    sse = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    s = F.when(n > 2, F.sqrt(sse / (n - 2)))
    h = F.col("horizon")
    x0 = F.lit(last_x) + h
    point = intercept + slope * x0
    half = F.lit(Z80) * s * F.sqrt(1 + 1 / n + (x0 - F.col("_xbar")) ** 2 / F.col("_sxx"))
    out = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    lower, upper = point - half, point + half
    if floor is not None:
        point, lower, upper = (F.greatest(c, F.lit(floor)) for c in (point, lower, upper))
    return out.select(
        *keys,
        F.add_months(F.lit(last_month), h).alias("forecast_month"),
        h.cast("int").alias("horizon"),
        F.round(point.cast("double"), 3).alias("forecast"),
        F.round(lower.cast("double"), 3).alias("lower"),
        F.round(upper.cast("double"), 3).alias("upper"),
        "fit_months",
        slope.alias("slope"),
    )


def monthly_project_net_cost(billing: DataFrame) -> DataFrame:
    """Net cost per project number, currency and UTC month of usage, every line (exact, rounded)."""
    lines = billing.select(
        F.col("project.number").alias("project_number"), "currency", month_start_utc("usage_start_time").alias("usage_month"),
        line_net().alias("_net"),
    )
    return lines.groupBy("project_number", "currency", "usage_month").agg(
        F.coalesce(round3(F.sum("_net")), F.lit(0.0)).alias("value")
    )


def spend_forecast(billing: DataFrame, horizon: int = 3) -> DataFrame:
    """Net cost forecast per project and currency (NULL project: unassigned lines such as tax)."""
    last_day = billing.agg(F.max(utc_date("usage_start_time")).alias("d")).select(
        F.when(F.col("d") == F.last_day("d"), F.trunc("d", "month")).otherwise(F.add_months(F.trunc("d", "month"), -1))
    ).first()[0]
    values = monthly_project_net_cost(billing).where(F.col("usage_month") <= F.lit(last_day).cast("date"))
    return trend_forecast(values, ["project_number", "currency"], horizon).withColumnRenamed(
        "forecast", "forecast_net_cost"
    )


def monthly_project_emissions(billing: DataFrame, carbon: DataFrame) -> DataFrame:
    """Total emissions (kg CO2e) per project and month over carbon rows whose key has spend.

    Where a key was restated, only its newest model version counts.
    """
    from greenledger.operators.carbon import carbon_latest_version
    from greenledger.operators.carbon import carbon_keys
    from greenledger.operators.billing import flat_lines
    from greenledger.schemas import K5

    keys = flat_lines(billing).select(*K5).distinct()
    carbon = carbon_latest_version(carbon)
    rows = carbon.select(*carbon_keys(carbon), F.col("carbon_footprint_total_kgCO2e.location_based").alias("_kg"))
    reaching = rows.join(keys, on=K5, how="left_semi")
    return reaching.groupBy("project_number", "usage_month").agg(
        F.coalesce(round3(F.sum(exact("_kg"))), F.lit(0.0)).alias("value")
    )


def emissions_forecast(billing: DataFrame, carbon: DataFrame, horizon: int = 3) -> DataFrame:
    """Emissions forecast per project; forecasts and bands never go below 0."""
    values = monthly_project_emissions(billing, carbon)
    return trend_forecast(values, ["project_number"], horizon, floor=0.0).withColumnRenamed(
        "forecast", "forecast_kgCO2e"
    )
