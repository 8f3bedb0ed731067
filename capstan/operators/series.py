"""Operators over many monthly series at once: ``(series_id, ts, value)`` rows.

Ingest keeps one row per (series, month) with a month label of one year
digit and a two-digit month, so a series holds at most 108 points. Ordered
work uses ``Window.partitionBy(series_id)``, which shuffles once by series
and keeps every series in one task; that bound is what makes the per-series
arrays used by the autocorrelation and density operators safe.

The least-squares AR fit never loops in Python over rows: the regression
cross products are summed by Spark (``groupBy`` for the full fit, a running
window for every walk-forward refit at once) and only the small normal
equations are solved in an Arrow-batched UDF. The exact-likelihood fit runs
a vectorised optimiser over each Arrow batch of series.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.config import Z95, Z99
from capstan.functions.dates import parse_period
from capstan.operators import arima_math as am

KEY = "series_id"
P = 5                     # autoregressive order
K = P + 1                 # unknowns of the least-squares fit: intercept and P lags
TRAIN_FRACTION = 0.66


def ingest(raw: DataFrame) -> DataFrame:
    """Valid observations: parsed month, non-NULL value, one row per (series, month)."""
    return (raw.select(KEY, parse_period(F.col("period")).alias("ts"), "value")
            .where(F.col("ts").isNotNull() & F.col("value").isNotNull())
            .dropDuplicates([KEY, "ts"]))


def _ordered() -> Window:
    return Window.partitionBy(KEY).orderBy("ts")


def head(series: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` points of every series: series_id, point, ts, value."""
    return (series.withColumn("point", F.row_number().over(_ordered()))
            .where(F.col("point") <= n).select(KEY, "point", "ts", "value"))


def describe(df: DataFrame, value: str, key: str = KEY) -> DataFrame:
    """Per key: n, mean, sample std, min, linear-interpolation quartiles, max."""
    q = F.percentile(F.col(value), [0.25, 0.5, 0.75])
    return (df.groupBy(key)
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                 q.alias("_q"), F.max(value).alias("max"))
            .select(key, "n", "mean", "std", "min", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"))


def positions(series: DataFrame) -> DataFrame:
    """Adds ``position`` (1-based, in ts order) and ``n`` (points in the series)."""
    return (series.withColumn("position", F.row_number().over(_ordered()))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(KEY))))


def chronological_split(series: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """role = 'train' for the first floor(fraction * n) points, else 'test'."""
    df = positions(series)
    cut = F.floor(F.col("n") * F.lit(train_fraction))
    return df.select(KEY, F.col("position").cast("int").alias("position"), "ts", "n",
                     F.when(F.col("position") <= cut, "train").otherwise("test").alias("role"))


def difference_lags(series: DataFrame, lags: int = P, d: int = 1) -> DataFrame:
    """``d``-th differences (``diff``) and their ``lags`` lags, by position (gaps in months ignored).

    With the default ``d = 1`` these are first differences; ``d = 0`` keeps the levels.
    """
    w = _ordered()
    df = series.withColumn("position", F.row_number().over(w).cast("int")).withColumn("_d0", F.col("value"))
    for k in range(1, d + 1):
        df = df.withColumn(f"_d{k}", F.col(f"_d{k - 1}") - F.lag(f"_d{k - 1}", 1).over(w))
    df = df.withColumn("diff", F.col(f"_d{d}"))
    return df.select(KEY, "position", "ts", "value", "diff",
                     *[F.lag("diff", i).over(w).alias(f"diff_lag{i}") for i in range(1, lags + 1)])


def autocorrelation(series: DataFrame) -> DataFrame:
    """acf at every lag 1..n with the whole-series mean, and the 95% / 99% bands.

    Works on the ordered values of each series as an array (at most 108
    points), so no pairs of rows are ever materialised.
    """
    values = F.transform(F.array_sort(F.collect_list(F.struct("ts", "value"))), lambda s: s["value"])
    arr = series.groupBy(KEY).agg(values.alias("x"))
    n = F.size("x")
    mean = F.aggregate("x", F.lit(0.0), lambda a, v: a + v) / n
    arr = arr.withColumn("n", n).withColumn("c", F.transform("x", lambda v: v - mean))
    # A constant series has no correlation, whatever rounding leaves of its deviations.
    denom = F.when(F.array_min("x") < F.array_max("x"), F.aggregate("c", F.lit(0.0), lambda a, v: a + v * v))

    def lagged(h: Column) -> Column:
        prods = F.zip_with(F.slice("c", 1, F.col("n") - h), F.slice("c", h + 1, F.col("n") - h),
                           lambda a, b: a * b)
        return F.aggregate(prods, F.lit(0.0), lambda a, v: a + v)

    acf = F.transform(F.sequence(F.lit(1), F.col("n")),
                      lambda h: F.struct(h.alias("lag"), F.try_divide(lagged(h), denom).alias("acf")))
    out = arr.select(KEY, "n", F.explode(acf).alias("r"))
    return out.select(KEY, F.col("r.lag").cast("int").alias("lag"), F.col("r.acf").alias("acf"),
                      (F.lit(Z95) / F.sqrt("n")).alias("band95"),
                      (F.lit(Z99) / F.sqrt("n")).alias("band99"))


# Least-squares AR(P) on first differences, with an intercept.

def _regressors(p: int = P) -> list[Column]:
    return [F.lit(1.0)] + [F.col(f"diff_lag{i}") for i in range(1, p + 1)]


def cross_products(y: Column, xs: list[Column]) -> list[Column]:
    """Packed cross products of one regression row: upper triangle of x x', x y, y y."""
    terms = []
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            terms.append(xs[i] * xs[j])
    terms += [x * y for x in xs]
    terms.append(y * y)
    return terms


def n_terms(k: int) -> int:
    """Packed cross products of a regression with ``k`` regressors."""
    return k * (k + 1) // 2 + k + 1

FIT_SCHEMA = T.StructType([
    T.StructField("intercept", T.DoubleType()),
    T.StructField("phi", T.ArrayType(T.DoubleType())),
    T.StructField("sse", T.DoubleType()),
    T.StructField("inv_diag", T.ArrayType(T.DoubleType())),
    T.StructField("ok", T.BooleanType()),
])


@F.pandas_udf(FIT_SCHEMA)
def solve_normal_equations(sums: pd.Series, n_obs: pd.Series, k: pd.Series) -> pd.DataFrame:
    """Solve each row's AR normal equations from its packed sums (``k`` regressors)."""
    width = int(k.iloc[0]) if len(k) else K
    mat = np.stack([np.asarray(s, dtype=float) for s in sums]) if len(sums) else np.zeros((0, n_terms(width)))
    res = am.solve_least_squares(mat, n_obs.to_numpy(dtype=float), width)
    ok = res["ok"]
    beta = res["beta"]
    return pd.DataFrame({
        "intercept": np.where(ok, beta[:, 0], np.nan),
        "phi": [list(b[1:]) if o else None for b, o in zip(beta, ok)],
        "sse": np.where(ok, res["sse"], np.nan),
        "inv_diag": [list(v) if o else None for v, o in zip(res["inv_diag"], ok)],
        "ok": ok,
    })


def _fit_columns(fit: Column, n_obs: Column) -> list[Column]:
    ok = fit["ok"]
    phi_sum = F.aggregate(fit["phi"], F.lit(0.0), lambda a, v: a + v)
    return [
        F.when(ok, fit["intercept"]).alias("intercept"),
        F.when(ok, F.try_divide(fit["intercept"], F.lit(1.0) - phi_sum)).alias("drift_mean"),
        F.when(ok, fit["phi"]).alias("phi"),
        F.when(ok, fit["sse"]).alias("sse"),
        F.when(ok, F.sqrt(F.try_divide(fit["sse"], n_obs.cast("double")))).alias("sigma"),
        F.when(ok, "ok").otherwise("unfit").alias("status"),
    ]


def fit_cls(lags: DataFrame, p: int = P) -> DataFrame:
    """Per series: n_points, n_obs, intercept, drift_mean, phi, sse, sigma, status (and _inv_diag).

    ``lags`` comes from ``difference_lags`` with at least ``p`` lags.
    """
    rows = lags.where(F.col(f"diff_lag{p}").isNotNull())
    sums = cross_products(F.col("diff"), _regressors(p))
    per = (rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_obs"),
                                 *[F.sum(t).alias(f"_s{i}") for i, t in enumerate(sums)]))
    points = lags.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_points"))
    per = points.join(per, KEY, "left").withColumn("n_obs", F.coalesce("n_obs", F.lit(0)))
    packed = F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) for i in range(len(sums))])
    fit = per.withColumn("_fit", solve_normal_equations(packed, F.col("n_obs"), F.lit(p + 1)))
    return fit.select(KEY, "n_points", "n_obs", *_fit_columns(F.col("_fit"), F.col("n_obs")),
                      F.col("_fit.inv_diag").alias("_inv_diag"))


def undifference(levels: list[Column], d: int) -> Column:
    """The part of the next level fixed by the ``d`` previous levels (``levels[j - 1]`` = y[t - j]).

    y[t] = sum_j (-1)^(j+1) C(d, j) y[t - j] + (d-th difference at t).
    """
    total = F.lit(0.0)
    for j in range(1, d + 1):
        total = total + F.lit(float((-1) ** (j + 1) * comb(d, j))) * levels[j - 1]
    return total


def _one_step(level: Column, intercept: Column, phi: Column, diffs: list[Column]) -> Column:
    """``level + intercept + sum(phi[i] * diffs[i])``."""
    total = level + intercept
    for i, d in enumerate(diffs):
        total = total + phi[i] * d
    return total


def residuals_cls(lags: DataFrame, fit: DataFrame, p: int = P) -> DataFrame:
    """In-sample one-step residuals of fitted series: series_id, ts, actual, fitted, residual."""
    ok = fit.where(F.col("status") == "ok").select(KEY, "intercept", "phi")
    rows = lags.where(F.col(f"diff_lag{p}").isNotNull()).join(ok, KEY)
    fitted = _one_step(F.lit(0.0), F.col("intercept"), F.col("phi"),
                       [F.col(f"diff_lag{i}") for i in range(1, p + 1)])
    return rows.select(KEY, "ts", F.col("diff").alias("actual"), fitted.alias("fitted"),
                       (F.col("diff") - fitted).alias("residual"))


def next_value_cls(lags: DataFrame, fit: DataFrame, p: int = P, d: int = 1) -> DataFrame:
    """Next-month forecast of fitted series from the last points and their last ``p`` differences."""
    w = Window.partitionBy(KEY).orderBy("position")
    last = (lags.select("*", *[F.lag("value", j).over(w).alias(f"_y{j}") for j in range(1, d)])
            .withColumn("_last", F.max("position").over(Window.partitionBy(KEY)))
            .where(F.col("position") == F.col("_last")))
    ok = fit.where(F.col("status") == "ok").select(KEY, "intercept", "phi")
    diffs = [F.col("diff")] + [F.col(f"diff_lag{i}") for i in range(1, p)]
    level = undifference([F.col("value")] + [F.col(f"_y{j}") for j in range(1, d)], d)
    return last.join(ok, KEY).select(
        KEY, F.col("ts").alias("last_ts"), F.add_months("ts", 1).alias("next_ts"),
        _one_step(level, F.col("intercept"), F.col("phi"), diffs).alias("next_value"))


def walk_forward_cls(lags: DataFrame, train_fraction: float = TRAIN_FRACTION, p: int = P,
                     d: int = 1) -> DataFrame:
    """One-step predictions at each test position from a refit on all earlier actual points.

    A running sum over ``rowsBetween(unboundedPreceding, -1)`` gives the
    cross products of every prefix in one window pass; each test row then
    solves its own normal equations. Later points never reach a prefix.
    """
    w = Window.partitionBy(KEY).orderBy("position")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    usable = F.col(f"diff_lag{p}" if p else "diff").isNotNull()
    sums = cross_products(F.col("diff"), _regressors(p))
    df = lags.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(KEY)))
    df = df.select(KEY, "position", "ts", "value", "n",
                   undifference([F.lag("value", j).over(w) for j in range(1, d + 1)], d).alias("_prev"),
                   *[F.col(f"diff_lag{i}") for i in range(1, p + 1)],
                   F.sum(F.when(usable, 1).otherwise(0)).over(before).alias("_n_obs"),
                   *[F.sum(F.when(usable, t).otherwise(0.0)).over(before).alias(f"_s{i}")
                     for i, t in enumerate(sums)])
    test = df.where(F.col("position") > F.floor(F.col("n") * F.lit(train_fraction)))
    n_obs = F.coalesce(F.col("_n_obs"), F.lit(0))
    packed = F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) for i in range(len(sums))])
    test = test.withColumn("_fit", solve_normal_equations(packed, n_obs, F.lit(p + 1)))
    pred = _one_step(F.col("_prev"), F.col("_fit.intercept"), F.col("_fit.phi"),
                     [F.col(f"diff_lag{i}") for i in range(1, p + 1)])
    return test.select(KEY, "position", "ts", F.col("value").alias("actual"),
                       F.when(F.col("_fit.ok"), pred).alias("predicted"))


def backtest_mse(predictions: DataFrame) -> DataFrame:
    """Per series: test positions, positions with a prediction and their mean squared error."""
    err = F.pow(F.col("actual") - F.col("predicted"), 2)
    return predictions.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_test"),
                                        F.count("predicted").alias("n_predicted"),
                                        F.avg(err).alias("mse"))


def select_model(lags: DataFrame, orders: int = P) -> DataFrame:
    """Backtest simple and autoregressive one-step forecasts per series and mark the best.

    Models: last_value, year_ago (the value dated twelve months before) and
    ar0 to ar``orders``, refitted at each test position. Only models that
    predict every test position compete; ties go to the first in this order.
    """
    by_month = Window.partitionBy(KEY).orderBy(F.year("ts") * 12 + F.month("ts"))
    df = positions(lags.select(KEY, "ts", "value")).select(
        KEY, "position", "n", F.col("value").alias("actual"), F.lag("value").over(_ordered()).alias("last_value"),
        F.max("value").over(by_month.rangeBetween(-12, -12)).alias("year_ago"))
    test = df.where(F.col("position") > F.floor(F.col("n") * F.lit(TRAIN_FRACTION)))
    names = ["last_value", "year_ago", *[f"ar{p}" for p in range(orders + 1)]]
    runs = [test.select(KEY, "actual", F.col(m).alias("predicted")) for m in names[:2]]
    runs += [walk_forward_cls(lags, p=p).select(KEY, "actual", "predicted") for p in range(orders + 1)]
    scores = None
    for i, run in enumerate(runs):
        score = backtest_mse(run).withColumn("_order", F.lit(i)).withColumn("model", F.lit(names[i]))
        scores = score if scores is None else scores.unionByName(score)
    full = F.when(F.col("n_predicted") == F.col("n_test"), F.struct("mse", "_order"))
    best = F.min(full).over(Window.partitionBy(KEY))["_order"]
    return scores.withColumn("is_best", F.coalesce(best == F.col("_order"), F.lit(False))).select(
        KEY, "model", "n_test", "n_predicted", "mse", "is_best")


def _extend(start: Column, phi: Column, steps: int, p: int) -> Column:
    """Continue ``start`` (at least ``p`` values) by x[t] = sum(phi[i] * x[t - i]); the new values."""
    def step(x: Column, _: Column) -> Column:
        new = F.lit(0.0)
        for i in range(1, p + 1):
            new = new + phi[i - 1] * F.element_at(x, -i)
        return F.concat(x, F.array(new))

    return F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step), -steps, steps)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def mle_horizon(fit: DataFrame, steps: int = 12, p: int = P) -> DataFrame:
    """Forecast the next ``steps`` months of each fitted series with standard errors and 95% bounds.

    ``fit`` comes from ``fit_mle`` on first differences. The uncertainty of
    the estimates themselves is left out.
    """
    last = F.transform(F.sequence(F.lit(p), F.lit(1), F.lit(-1)),
                       lambda i: F.element_at("values", -i) - F.element_at("values", -i - 1) - F.col("mean_diff"))
    weights = F.concat(F.array(F.lit(1.0)), _extend(
        F.array(*[F.lit(0.0)] * (p - 1), F.lit(1.0)), F.col("phi"), steps - 1, p))
    paths = fit.where(F.col("status") == "ok").select(
        KEY, "mean_diff", "sigma", F.element_at("values", -1).alias("level"), F.element_at("times", -1).alias("last_ts"),
        _extend(last, F.col("phi"), steps, p).alias("moves"), weights.alias("weights"))
    paths = paths.withColumn("sums", F.transform(
        F.sequence(F.lit(1), F.lit(steps)), lambda j: _total(F.slice("weights", F.lit(1), j))))
    rows = paths.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    squares = F.transform(F.slice("sums", F.lit(1), F.col("step")), lambda v: v * v)
    rows = rows.select(
        KEY, "step", F.add_months("last_ts", F.col("step")).alias("ts"),
        (F.col("level") + F.col("step") * F.col("mean_diff") + _total(F.slice("moves", F.lit(1), F.col("step")))).alias("value"),
        (F.col("sigma") * F.sqrt(_total(squares))).alias("std_error"))
    return rows.select("*", (F.col("value") - Z95 * F.col("std_error")).alias("lower"),
                       (F.col("value") + Z95 * F.col("std_error")).alias("upper"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def gaussian_density(e: pd.Series, h: pd.Series, start: pd.Series, step: pd.Series,
                     points: pd.Series) -> pd.Series:
    """Density of each value array on its grid ``start + k * step``, k < points."""
    out = []
    for vals, bw, x0, dx, m in zip(e, h, start, step, points):
        x = x0 + dx * np.arange(int(m))
        u = (x[:, None] - np.asarray(vals, dtype=float)[None, :]) / bw
        out.append(np.exp(-0.5 * u * u).sum(axis=1) / (len(vals) * bw * np.sqrt(2 * np.pi)))
    return pd.Series(out)


def kernel_density(residuals: DataFrame, value: str = "residual", points: int = 1000) -> DataFrame:
    """Gaussian kernel density of each series' values on an even grid of ``points``.

    Bandwidth ``s * n^(-1/5)``; the grid runs from ``min - r/2`` to
    ``max + r/2``, ``r`` the range. Series with fewer than 2 values or a zero
    range are left out. Spark gathers each series' values (at most 108) and
    its statistics; the grid sums are one vectorised NumPy expression per series.
    """
    per = (residuals.groupBy(KEY)
           .agg(F.collect_list(value).alias("e"), F.count(value).alias("n"),
                F.stddev_samp(value).alias("s"), F.min(value).alias("lo"), F.max(value).alias("hi"))
           .where((F.col("n") >= 2) & (F.col("hi") > F.col("lo"))))
    per = (per.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
           .withColumn("start", F.col("lo") - (F.col("hi") - F.col("lo")) / 2)
           .withColumn("step", 2 * (F.col("hi") - F.col("lo")) / F.lit(points - 1)))
    per = spread(per)
    dens = gaussian_density(F.col("e"), F.col("h"), F.col("start"), F.col("step"), F.lit(points))
    return (per.select(KEY, "start", "step", F.posexplode(dens).alias("k", "density"))
            .select(KEY, F.col("k").cast("int").alias("k"),
                    (F.col("start") + F.col("k") * F.col("step")).alias("x"), "density"))


def spread(df: DataFrame, key: str = KEY) -> DataFrame:
    """Hash-partition per-series rows over the cluster before Python work.

    Small per-series tables would otherwise be coalesced into a few
    partitions by adaptive execution, leaving the fits on a few cores. The
    partitioning is by a hash of the key, not the key itself, so the planner
    does not mistake it for the grouping shuffle before it and drop it.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, F.xxhash64(key))


# Exact-likelihood AR(P) on first differences with a mean.

MLE_SCHEMA = T.StructType([
    T.StructField("n_obs", T.LongType()),
    T.StructField("mean_diff", T.DoubleType()),
    T.StructField("phi", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("ok", T.BooleanType()),
])


@F.pandas_udf(MLE_SCHEMA)
def fit_exact(values: pd.Series, order: pd.Series, differences: pd.Series) -> pd.DataFrame:
    """Exact-likelihood AR fit of each ordered value array (one batch of series at once)."""
    p = int(order.iloc[0]) if len(order) else P
    d = int(differences.iloc[0]) if len(differences) else 1
    res = am.fit_exact_ar([np.asarray(v, dtype=float) for v in values], p=p, d=d, min_obs=p + 2)
    ok = res["ok"]
    return pd.DataFrame({
        "n_obs": res["n_obs"].astype("int64"),
        "mean_diff": np.where(ok, res["mu"], np.nan),
        "phi": [list(p) if o else None for p, o in zip(res["phi"], ok)],
        "sigma": np.where(ok, np.sqrt(res["sigma2"]), np.nan),
        "loglik": np.where(ok, res["loglik"], np.nan),
        "ok": ok,
    })


def ordered_values(series: DataFrame) -> DataFrame:
    """Per series: its values as an array in ts order, and its last ts."""
    pts = F.array_sort(F.collect_list(F.struct("ts", "value")))
    return (series.groupBy(KEY).agg(pts.alias("_pts"))
            .select(KEY, F.transform("_pts", lambda s: s["value"]).alias("values"),
                    F.transform("_pts", lambda s: s["ts"]).alias("times")))


def _mle_columns(fit: Column, p: int = P) -> list[Column]:
    ok = fit["ok"]
    n = fit["n_obs"].cast("double")
    ll = fit["loglik"]
    return [
        fit["n_obs"].alias("n_obs"),
        F.when(ok, fit["mean_diff"]).alias("mean_diff"),
        F.when(ok, fit["phi"]).alias("phi"),
        F.when(ok, fit["sigma"]).alias("sigma"),
        F.when(ok, ll).alias("loglik"),
        F.when(ok, -2 * ll + 2 * (p + 2)).alias("aic"),
        F.when(ok, -2 * ll + (p + 2) * F.log(n)).alias("bic"),
        F.when(ok, -2 * ll + 2 * (p + 2) * F.log(F.log(n))).alias("hqic"),
        F.when(ok, "ok").otherwise("unfit").alias("status"),
    ]


def fit_mle(series: DataFrame, p: int = P, d: int = 1) -> DataFrame:
    """Per series: n_obs, mean_diff, phi, sigma, loglik, aic, bic, hqic, status (and values).

    Series with fewer than ``p + 2`` differences, or constant ones, are not fit.
    """
    arr = spread(ordered_values(series))
    fit = arr.withColumn("_fit", fit_exact(F.col("values"), F.lit(p), F.lit(d)))
    return fit.select(KEY, F.size("values").cast("long").alias("n_points"), *_mle_columns(F.col("_fit"), p),
                      "values", "times")


def mle_forecast(values: Column, mean_diff: Column, phi: Column, p: int = P, d: int = 1) -> Column:
    """Next level from an ordered value array: for first differences
    ``y_n + mu * (1 - sum(phi)) + sum(phi[i] * d_{n-i})``, in general the
    undifferenced one-step forecast of the ``d``-th differences."""
    phi_sum = F.aggregate(phi, F.lit(0.0), lambda a, v: a + v)
    level = undifference([F.element_at(values, -j) for j in range(1, d + 1)], d)
    total = level + mean_diff * (F.lit(1.0) - phi_sum)
    for i in range(1, p + 1):
        diff = F.lit(0.0)
        for k in range(d + 1):
            diff = diff + F.lit(float((-1) ** k * comb(d, k))) * F.element_at(values, -(i + k))
        total = total + phi[i - 1] * diff
    return total


def walk_forward_mle(series: DataFrame, train_fraction: float = TRAIN_FRACTION, p: int = P,
                     d: int = 1) -> DataFrame:
    """One-step predictions at each test position from an exact-likelihood refit on the prefix.

    Series arrays are spread over the cluster first; the prefixes are then
    generated inside each task, so the expansion never crosses a shuffle.
    """
    arr = spread(ordered_values(series)).withColumn("n", F.size("values"))
    k = F.floor(F.col("n") * F.lit(train_fraction)).cast("int")
    tests = arr.select(KEY, "values", "times",
                       F.explode(F.sequence(k + 1, F.col("n"))).alias("position"))
    tests = tests.withColumn("prefix", F.slice("values", 1, F.col("position") - 1))
    fit = tests.withColumn("_fit", fit_exact(F.col("prefix"), F.lit(p), F.lit(d)))
    ok = fit["_fit.ok"]
    pred = mle_forecast(F.col("prefix"), F.col("_fit.mean_diff"), F.col("_fit.phi"), p, d)
    return fit.select(KEY, F.col("position").cast("int").alias("position"),
                      F.element_at("times", F.col("position")).alias("ts"),
                      F.element_at("values", F.col("position")).alias("actual"),
                      F.when(ok, pred).alias("predicted"))


TERM_SCHEMA = T.StructType([
    T.StructField("p_values", T.ArrayType(T.DoubleType())),
    T.StructField("roots_real", T.ArrayType(T.DoubleType())),
    T.StructField("roots_imag", T.ArrayType(T.DoubleType())),
])


@F.pandas_udf(TERM_SCHEMA)
def term_tests(z: pd.Series, phi: pd.Series) -> pd.DataFrame:
    """Two-sided normal p-values of z statistics and the roots of ``1 - sum(phi_i L^i)``."""
    pv, rr, ri = [], [], []
    for zs, ph in zip(z, phi):
        if zs is None or ph is None:
            pv.append(None)
            rr.append(None)
            ri.append(None)
            continue
        pv.append(list(am.normal_two_sided_p(np.asarray(zs, dtype=float))))
        coeffs = np.concatenate([-np.asarray(ph, dtype=float)[::-1], [1.0]])
        roots = np.roots(coeffs) if np.any(coeffs[:-1] != 0) else np.array([])
        roots = sorted(roots, key=lambda c: (abs(c), c.real, c.imag))
        roots = list(roots) + [complex(np.nan, np.nan)] * (len(ph) - len(roots))
        rr.append([float(c.real) for c in roots])
        ri.append([float(c.imag) for c in roots])
    return pd.DataFrame({"p_values": pv, "roots_real": rr, "roots_imag": ri})


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def exact_standard_errors(values: pd.Series, mean_diff: pd.Series, phi: pd.Series,
                          differences: pd.Series) -> pd.Series:
    """Standard errors of (mean, phi) of exact-likelihood fits, one batch of series at once."""
    if not len(values):
        return pd.Series([], dtype=object)
    coefs = np.stack([np.asarray(c, dtype=float) for c in phi])
    se = am.exact_ar_standard_errors([np.asarray(v, dtype=float) for v in values],
                                     mean_diff.to_numpy(dtype=float), coefs, p=coefs.shape[1],
                                     d=int(differences.iloc[0]))
    return pd.Series([list(r) for r in se])


def _terms(rows: DataFrame, first_term: str, method: str, p: int = P) -> DataFrame:
    """Explode (coef, se) arrays into one row per term with z, p-value, interval and roots."""
    z = F.zip_with("coef", "se", lambda c, s: F.try_divide(c, s))
    rows = rows.withColumn("z", z).withColumn("_t", term_tests(F.col("z"), F.col("phi")))
    names = F.array(F.lit(first_term), *[F.lit(f"ar.L{i}") for i in range(1, p + 1)])
    rows = rows.select(KEY, F.posexplode(names).alias("i", "term"), "coef", "se", "z", "_t")
    root = F.col("i") - 1
    re = F.when(F.col("i") > 0, F.col("_t.roots_real")[root])
    im = F.when(F.col("i") > 0, F.col("_t.roots_imag")[root])
    coef, se = F.col("coef")[F.col("i")], F.col("se")[F.col("i")]
    return rows.select(
        KEY, F.lit(method).alias("method"), "term", coef.alias("coef"), se.alias("std_err"),
        F.col("z")[F.col("i")].alias("z"), F.col("_t.p_values")[F.col("i")].alias("p_value"),
        (coef - F.lit(Z95) * se).alias("ci_lower"), (coef + F.lit(Z95) * se).alias("ci_upper"),
        re.alias("root_real"), im.alias("root_imag"), F.sqrt(re * re + im * im).alias("root_modulus"))


def term_summary(fit: DataFrame, p: int = P) -> DataFrame:
    """Per least-squares fit and term: estimate, standard error, z, p-value, 95% interval.

    Standard errors use ``sse / (n_obs - 6)`` times the diagonal of the
    inverse cross-product matrix. AR rows also carry one root of the AR
    polynomial each (real part, imaginary part, modulus), sorted by modulus.
    """
    ok = fit.where(F.col("status") == "ok")
    s2 = F.try_divide(F.col("sse"), F.greatest(F.col("n_obs") - (p + 1), F.lit(0)))
    rows = ok.select(KEY, F.concat(F.array("intercept"), F.col("phi")).alias("coef"),
                     F.transform("_inv_diag", lambda v: F.sqrt(v * s2)).alias("se"), "phi")
    return _terms(rows, "const", "cls", p)


def term_summary_mle(fit: DataFrame, p: int = P, d: int = 1) -> DataFrame:
    """Per exact-likelihood fit and term ('mean', 'ar.L1'..): estimate and observed-information
    standard error, z, p-value, 95% interval and AR roots."""
    ok = spread(fit.where(F.col("status") == "ok"))
    rows = ok.select(KEY, F.concat(F.array("mean_diff"), F.col("phi")).alias("coef"),
                     exact_standard_errors(F.col("values"), F.col("mean_diff"), F.col("phi"),
                                           F.lit(d)).alias("se"),
                     "phi")
    return _terms(rows, "mean", "mle", p)


def fit_arima(series: DataFrame, order: tuple[int, int, int] = (P, 1, 0), method: str = "cls") -> DataFrame:
    """Fit ARIMA(p, d, 0) with a constant to every series by ``cls`` or ``mle``.

    Pure autoregressions on ``d``-th differences: ``q`` must be 0.
    """
    p, d, q = order
    if q != 0:
        raise ValueError("moving-average terms are not supported (q must be 0)")
    if d < 0:
        raise ValueError("the differencing order must not be negative")
    if p < 1:
        raise ValueError("the autoregressive order must be at least 1")
    if method == "cls":
        return fit_cls(difference_lags(series, p, d), p)
    if method == "mle":
        return fit_mle(series, p, d)
    raise ValueError(f"unknown method {method!r}")
