"""Series operators: statements on the tables, expected values of a known series,
and least-squares fits checked against NumPy on every series of the tables."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from capstan.operators import arima_math as am
from capstan.operators import series as so
from capstan.plans import series as sp
from capstan.plans import sql
from capstan.sources.tables import read_series_csv
from tests.conftest import  tables_dir

# A 36-month sales series (years 1-3), used for its published fit values.
SALES = [266.0, 145.9, 183.1, 119.3, 180.3, 168.5, 231.8, 224.5, 192.8, 122.9, 336.5, 185.9,
         194.3, 149.5, 210.1, 273.3, 191.4, 287.0, 226.0, 303.6, 289.9, 421.6, 264.5, 342.3,
         339.7, 440.4, 315.9, 439.3, 401.3, 437.4, 575.5, 407.6, 682.0, 475.3, 581.3, 646.9]

JOBS = ["series_csv_ingest", "series_head", "series_describe", "series_autocorrelation",
        "series_difference_lags", "series_chronological_split"]


def _sales_raw(spark, extra=()):
    rows = [("sales", f"{1 + i // 12}-{1 + i % 12:02d}", v) for i, v in enumerate(SALES)]
    rows += list(extra)
    return spark.createDataFrame(rows, "series_id string, period string, value double")


@pytest.fixture(scope="module")
def sales(spark):
    # The caption and blank rows mimic the trailer of an exported file.
    raw = _sales_raw(spark, [("sales", "Monthly sales over three years (caption made up for the test)", None),
                             ("sales", None, None), ("sales", "10-01", 5.0), ("sales", "1-13", 5.0),
                             ("sales", "1-01", 266.0)])
    return so.ingest(raw)


def test_ingest_drops_invalid_rows(sales):
    rows = sales.orderBy("ts").collect()
    assert len(rows) == 36
    assert str(rows[0]["ts"]) == "1901-01-01" and str(rows[-1]["ts"]) == "1903-12-01"


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="series-csv-")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w", newline="") as fh:
        fh.write('"Month","Sales"\r\n')
        for i, v in enumerate(SALES):
            fh.write(f'"{1 + i // 12}-{1 + i % 12:02d}",{v}\r\n')
        fh.write('\r\n"Monthly sales over three years (caption made up for the test)"\r\n\r\n')
    series = so.ingest(read_series_csv(spark, path))
    rows = series.orderBy("ts").collect()
    assert [r["value"] for r in rows] == SALES
    assert {r["series_id"] for r in rows} == {"sales"}


def test_describe_values(sales):
    r = so.describe(sales, "value").first()
    assert r["n"] == 36
    assert r["mean"] == pytest.approx(312.6, abs=1e-4)
    assert r["std"] == pytest.approx(148.9372, abs=1e-4)
    assert (r["min"], r["q1"], r["median"], r["q3"], r["max"]) == pytest.approx(
        (119.3, 192.45, 280.15, 411.1, 682.0), abs=1e-6)


def test_autocorrelation_values(sales):
    rows = so.autocorrelation(sales).orderBy("lag").collect()
    assert len(rows) == 36
    acf = [r["acf"] for r in rows[:6]]
    assert acf == pytest.approx([0.6626, 0.7165, 0.6032, 0.5062, 0.4747, 0.3360], abs=1e-4)
    assert rows[-1]["acf"] == pytest.approx(0.0, abs=1e-12)
    assert rows[0]["band95"] == pytest.approx(0.3267, abs=1e-4)
    assert rows[0]["band99"] == pytest.approx(0.4293, abs=1e-4)


def test_split_sizes(sales):
    roles = [r["role"] for r in so.chronological_split(sales).orderBy("position").collect()]
    assert roles.count("train") == 23 and roles.count("test") == 13


def test_cls_fit_values(sales):
    lags = so.difference_lags(sales)
    fit = so.fit_cls(lags).first()
    assert fit["status"] == "ok" and fit["n_obs"] == 30 and fit["n_points"] == 36
    assert fit["intercept"] == pytest.approx(49.0144, abs=1e-4)
    assert fit["drift_mean"] == pytest.approx(14.0779, abs=1e-4)
    assert fit["phi"] == pytest.approx([-1.2012, -0.7632, -0.4629, -0.1909, 0.1367], abs=1e-4)
    assert fit["sigma"] == pytest.approx(63.0723, abs=1e-4)
    nxt = so.next_value_cls(lags, so.fit_cls(lags)).first()
    assert nxt["next_value"] == pytest.approx(556.562, abs=1e-3)
    assert str(nxt["next_ts"]) == "1904-01-01"
    wf = so.walk_forward_cls(lags).orderBy("position").collect()
    assert len(wf) == 13
    assert [r["predicted"] for r in wf[:3]] == pytest.approx([349.649, 323.124, 395.651], abs=1e-3)
    mse = so.backtest_mse(so.walk_forward_cls(lags)).first()
    assert mse["mse"] == pytest.approx(6393.199, abs=1e-3)
    res = so.residuals_cls(lags, so.fit_cls(lags)).collect()
    assert len(res) == 30
    assert sum(r["residual"] for r in res) == pytest.approx(0.0, abs=1e-6)
    assert sum(r["residual"] ** 2 for r in res) == pytest.approx(fit["sse"], rel=1e-9)


def test_mle_fit_values(sales):
    fit = so.fit_mle(sales).first()
    assert fit["status"] == "ok" and fit["n_obs"] == 35
    assert fit["mean_diff"] == pytest.approx(12.0649, rel=1e-3)
    assert fit["phi"] == pytest.approx([-1.1082, -0.6203, -0.3606, -0.1252, 0.1289], rel=1e-3)
    assert fit["sigma"] == pytest.approx(64.2414, rel=1e-3)
    assert fit["loglik"] == pytest.approx(-196.170, rel=1e-3)
    assert (fit["aic"], fit["bic"], fit["hqic"]) == pytest.approx((406.340, 417.227, 410.098), rel=1e-3)
    nxt = so.mle_forecast(F.col("values"), F.col("mean_diff"), F.col("phi"))
    assert so.fit_mle(sales).select(nxt).first()[0] == pytest.approx(564.214, rel=1e-3)
    wf = so.walk_forward_mle(sales).orderBy("position").collect()
    assert [r["predicted"] for r in wf[:3]] == pytest.approx([349.118, 306.513, 387.376], rel=1e-3)
    mse = so.backtest_mse(so.walk_forward_mle(sales)).first()
    assert mse["mse"] == pytest.approx(6958.325, rel=1e-3)


def test_degenerate_series_do_not_disturb_others(spark):
    raw = _sales_raw(spark, [("flat", f"1-{m:02d}", 7.0) for m in range(1, 13)]
                     + [("short", f"1-{m:02d}", float(m * m)) for m in range(1, 7)]
                     + [("one", "1-01", 3.0)])
    series = so.ingest(raw)
    fits = {r["series_id"]: r for r in so.fit_cls(so.difference_lags(series)).collect()}
    assert fits["sales"]["status"] == "ok"
    assert fits["sales"]["intercept"] == pytest.approx(49.0144, abs=1e-4)
    for sid in ("flat", "short", "one"):
        assert fits[sid]["status"] == "unfit" and fits[sid]["phi"] is None
    mle = {r["series_id"]: r for r in so.fit_mle(series).collect()}
    assert mle["sales"]["mean_diff"] == pytest.approx(12.0649, rel=1e-3)
    for sid in ("flat", "short", "one"):
        assert mle[sid]["status"] == "unfit" and mle[sid]["loglik"] is None
    report = {r["series_id"]: r for r in sp.report_cls(_inputs(spark, series)).collect()}
    assert set(report) == {"sales", "flat", "short", "one"}
    assert report["one"]["n_test"] == 1 and report["one"]["backtest_mse"] is None


def _inputs(spark, series):
    inputs = sp.SeriesInputs(spark, "unused")
    inputs.__dict__["series"] = series
    return inputs


def _numpy_cls(y):
    d = np.diff(y)
    if len(d) < 6 + 5:
        return None
    x = np.column_stack([np.ones(len(d) - 5)] + [d[5 - i:len(d) - i] for i in range(1, 6)])
    coef, *_ = np.linalg.lstsq(x, d[5:], rcond=None)
    return coef


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cls_matches_numpy_on_tables(spark, folder):
    inputs = sp.SeriesInputs(spark, tables_dir(folder))
    values = {r["series_id"]: np.array(r["values"]) for r in so.ordered_values(inputs.series).collect()}
    fits = {r["series_id"]: r for r in inputs.cls.collect()}
    checked = 0
    for sid, y in values.items():
        coef = _numpy_cls(y)
        fit = fits[sid]
        if coef is None:
            assert fit["status"] == "unfit"
            continue
        if fit["status"] != "ok":
            continue
        assert fit["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
        assert fit["phi"] == pytest.approx(list(coef[1:]), rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 10
    preds = {(r["series_id"], r["position"]): r["predicted"] for r in so.walk_forward_cls(inputs.lags).collect()}
    for sid, y in list(values.items())[:15]:
        n = len(y)
        for t in range(int(np.floor(n * 0.66)) + 1, n + 1):
            coef = _numpy_cls(y[:t - 1])
            got = preds[(sid, t)]
            if coef is None:
                assert got is None
                continue
            if got is None:
                continue
            d = np.diff(y[:t - 1])
            want = y[t - 2] + coef[0] + sum(coef[i] * d[-i] for i in range(1, 6))
            assert got == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_kernel_density_integrates_to_one(spark, sales):
    lags = so.difference_lags(sales)
    dens = so.kernel_density(so.residuals_cls(lags, so.fit_cls(lags))).orderBy("k").collect()
    assert len(dens) == 1000
    step = dens[1]["x"] - dens[0]["x"]
    assert sum(r["density"] for r in dens) * step == pytest.approx(1.0, abs=0.02)


def test_walk_forward_never_sees_later_points(spark):
    base = so.ingest(_sales_raw(spark))
    changed = base.withColumn("value", F.when(F.col("ts") == F.lit("1903-06-01").cast("date"),
                                              F.lit(9999.0)).otherwise(F.col("value")))
    a = {r["position"]: r["predicted"] for r in so.walk_forward_cls(so.difference_lags(base)).collect()}
    b = {r["position"]: r["predicted"] for r in so.walk_forward_cls(so.difference_lags(changed)).collect()}
    for pos in a:
        if pos <= 30:
            assert a[pos] == pytest.approx(b[pos], rel=1e-12)
    assert a[31] != pytest.approx(b[31])


def test_term_summary_both_methods(spark, sales):
    lags = so.difference_lags(sales)
    cls = {r["term"]: r for r in so.term_summary(so.fit_cls(lags)).collect()}
    assert list(cls) == ["const", "ar.L1", "ar.L2", "ar.L3", "ar.L4", "ar.L5"] or set(cls) == {
        "const", "ar.L1", "ar.L2", "ar.L3", "ar.L4", "ar.L5"}
    y = np.array(SALES)
    d = np.diff(y)
    x = np.column_stack([np.ones(len(d) - 5)] + [d[5 - i:len(d) - i] for i in range(1, 6)])
    coef, res, *_ = np.linalg.lstsq(x, d[5:], rcond=None)
    cov = res[0] / (len(d) - 5 - 6) * np.linalg.inv(x.T @ x)
    assert cls["ar.L1"]["std_err"] == pytest.approx(np.sqrt(cov[1, 1]), rel=1e-6)
    assert cls["const"]["coef"] == pytest.approx(coef[0], rel=1e-9)
    roots = np.roots(np.concatenate([-coef[1:][::-1], [1.0]]))
    assert sorted(r["root_modulus"] for t, r in cls.items() if t != "const") == pytest.approx(
        sorted(abs(roots)), rel=1e-6)
    mle = {r["term"]: r for r in so.term_summary_mle(so.fit_mle(sales)).collect()}
    assert mle["mean"]["coef"] == pytest.approx(12.0649, rel=1e-3)
    # Observed-information standard errors of (mean, phi1..phi5) for this series.
    assert [mle[t]["std_err"] for t in ["mean", "ar.L1", "ar.L2", "ar.L3", "ar.L4", "ar.L5"]] == \
        pytest.approx([3.652, 0.183, 0.282, 0.295, 0.280, 0.191], abs=2e-3)
    assert all(r["std_err"] > 0 and 0 <= r["p_value"] <= 1 for r in mle.values())
    assert all(r["root_modulus"] > 1 for t, r in mle.items() if t != "mean")


def test_standard_errors_beside_a_fit_at_the_unit_root():
    rng = np.random.default_rng(5)
    walks = [np.cumsum(rng.normal(1, 2, 40)) for _ in range(3)]
    # A step of the numerical derivative leads from the second fit to a root of exactly 1.
    mean, phi = np.ones(3), np.array([[0.2], [0.9999], [-0.3]])
    got = am.exact_ar_standard_errors(walks, mean, phi, p=1)
    assert np.isnan(got[1]).all()
    for i in (0, 2):
        alone = am.exact_ar_standard_errors(walks[i:i + 1], mean[:1], phi[i:i + 1], p=1)[0]
        assert np.isfinite(alone).all() and got[i] == pytest.approx(alone)


def test_mle_fits_are_local_maxima(spark):
    from capstan.operators import arima_math as am
    inputs = sp.SeriesInputs(spark, tables_dir("sf0.01"))
    fits = [r for r in so.fit_mle(inputs.series).collect() if r["status"] == "ok"]
    assert len(fits) > 10
    rng = np.random.default_rng(11)
    for r in fits:
        d = np.diff(np.array(r["values"]))
        model = am.ExactAR(d[None, :], np.array([len(d)]), 5)
        mu, phi = np.array([r["mean_diff"]]), np.array([r["phi"]])
        best = model.loglik(mu, phi)[0]
        assert best == pytest.approx(r["loglik"], abs=1e-6)
        for _ in range(20):
            dm = rng.normal(scale=0.01 * (1 + abs(mu[0])), size=1)
            dp = rng.normal(scale=0.01, size=(1, 5))
            trial_phi = phi + dp
            if not np.all(np.isfinite(am.ar_to_pacf(trial_phi))):
                continue
            assert model.loglik(mu + dm, trial_phi)[0] <= best + 1e-6


@pytest.mark.parametrize("p", [1, 2, 3])
def test_other_orders_match_numpy(spark, p):
    series = so.ingest(_sales_raw(spark))
    fit = so.fit_arima(series, (p, 1, 0), "cls").first()
    d = np.diff(np.array(SALES))
    x = np.column_stack([np.ones(len(d) - p)] + [d[p - i:len(d) - i] for i in range(1, p + 1)])
    coef, *_ = np.linalg.lstsq(x, d[p:], rcond=None)
    assert fit["n_obs"] == len(d) - p
    assert fit["intercept"] == pytest.approx(coef[0], rel=1e-8)
    assert fit["phi"] == pytest.approx(list(coef[1:]), rel=1e-8)
    lags = so.difference_lags(series, p)
    wf = so.walk_forward_cls(lags, p=p).orderBy("position").first()
    y = np.array(SALES[:wf["position"] - 1])
    dd = np.diff(y)
    xx = np.column_stack([np.ones(len(dd) - p)] + [dd[p - i:len(dd) - i] for i in range(1, p + 1)])
    c, *_ = np.linalg.lstsq(xx, dd[p:], rcond=None)
    assert wf["predicted"] == pytest.approx(y[-1] + c[0] + sum(c[i] * dd[-i] for i in range(1, p + 1)), rel=1e-8)
    mle = so.fit_arima(series, (p, 1, 0), "mle").first()
    assert mle["status"] == "ok" and len(mle["phi"]) == p
    assert mle["aic"] == pytest.approx(-2 * mle["loglik"] + 2 * (p + 2), rel=1e-12)


def test_unsupported_orders_are_rejected(spark):
    series = so.ingest(_sales_raw(spark))
    for order in [(5, 1, 1), (5, -1, 0), (0, 1, 0)]:
        with pytest.raises(ValueError):
            so.fit_arima(series, order)


@pytest.mark.parametrize("d", [0, 2])
def test_other_differencing_orders_match_numpy(spark, d):
    p = 2
    series = so.ingest(_sales_raw(spark))
    y = np.array(SALES)
    z = np.diff(y, n=d) if d else y
    x = np.column_stack([np.ones(len(z) - p)] + [z[p - i:len(z) - i] for i in range(1, p + 1)])
    coef, *_ = np.linalg.lstsq(x, z[p:], rcond=None)
    fit = so.fit_arima(series, (p, d, 0), "cls").first()
    assert fit["n_obs"] == len(y) - d - p
    assert fit["phi"] == pytest.approx(list(coef[1:]), rel=1e-8)
    lags = so.difference_lags(series, p, d)
    step = coef[0] + sum(coef[i] * z[-i] for i in range(1, p + 1))
    level = {0: 0.0, 2: 2 * y[-1] - y[-2]}[d]
    nxt = so.next_value_cls(lags, so.fit_cls(lags, p), p, d).first()["next_value"]
    assert nxt == pytest.approx(level + step, rel=1e-8)
    wf = so.walk_forward_cls(lags, p=p, d=d).orderBy("position").first()
    yy = y[:wf["position"] - 1]
    zz = np.diff(yy, n=d) if d else yy
    xx = np.column_stack([np.ones(len(zz) - p)] + [zz[p - i:len(zz) - i] for i in range(1, p + 1)])
    c, *_ = np.linalg.lstsq(xx, zz[p:], rcond=None)
    lv = {0: 0.0, 2: 2 * yy[-1] - yy[-2]}[d]
    assert wf["predicted"] == pytest.approx(lv + c[0] + sum(c[i] * zz[-i] for i in range(1, p + 1)), rel=1e-8)
    mle = so.fit_mle(series, p, d).first()
    assert mle["status"] == "ok" and mle["n_obs"] == len(y) - d
    pred = so.fit_mle(series, p, d).select(so.mle_forecast(F.col("values"), F.col("mean_diff"), F.col("phi"), p, d)).first()[0]
    mu, ph = mle["mean_diff"], np.array(mle["phi"])
    assert pred == pytest.approx(level + mu * (1 - ph.sum()) + sum(ph[i - 1] * z[-i] for i in range(1, p + 1)), rel=1e-9)
