"""Vectorised numerics for autoregressive fits, used inside Arrow-batched UDFs.

Every function works on a batch of independent problems at once (leading
axis ``B``), so one Arrow batch of series is solved with a handful of NumPy
calls instead of a Python loop per series.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np


# Least squares from cross-product sums.

def normal_equations(sums: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows of packed sums into ``X'X`` [B,k,k], ``X'y`` [B,k] and ``y'y`` [B].

    Each row holds the upper triangle of ``X'X`` row by row, then ``X'y``,
    then ``y'y`` (see ``capstan.operators.series.cross_products``).
    """
    b = sums.shape[0]
    xtx = np.zeros((b, k, k))
    pos = 0
    for i in range(k):
        for j in range(i, k):
            xtx[:, i, j] = sums[:, pos]
            xtx[:, j, i] = sums[:, pos]
            pos += 1
    xty = sums[:, pos:pos + k]
    yty = sums[:, pos + k]
    return xtx, xty, yty


def solve_least_squares(sums: np.ndarray, n_obs: np.ndarray, k: int,
                        tol: float = 1e-10) -> dict[str, np.ndarray]:
    """Solve many small least-squares problems from their sums.

    A problem is unfit when it has fewer observations than unknowns, or when
    its scaled ``X'X`` has an eigenvalue below ``tol`` (constant or collinear
    regressors). Returns beta [B,k], sse [B], inverse diagonal [B,k] and an
    ``ok`` mask; unfit rows are NaN.
    """
    b = sums.shape[0]
    xtx, xty, yty = normal_equations(sums, k)
    ok = n_obs >= k
    diag = np.einsum("bii->bi", xtx)
    ok &= np.all(diag > 0, axis=1)
    scale = 1.0 / np.sqrt(np.where(diag > 0, diag, 1.0))
    scaled = xtx * scale[:, :, None] * scale[:, None, :]
    eig = np.linalg.eigvalsh(np.where(ok[:, None, None], scaled, np.eye(k)))
    ok &= eig[:, 0] > tol
    beta = np.full((b, k), np.nan)
    inv_diag = np.full((b, k), np.nan)
    sse = np.full(b, np.nan)
    if ok.any():
        a = scaled[ok]
        rhs = (xty[ok] * scale[ok])
        z = np.linalg.solve(a, rhs[:, :, None])[:, :, 0]
        beta[ok] = z * scale[ok]
        inv = np.linalg.inv(a)
        inv_diag[ok] = np.einsum("bii->bi", inv) * scale[ok] ** 2
        fit = np.einsum("bi,bi->b", beta[ok], xty[ok])
        sse[ok] = np.maximum(yty[ok] - fit, 0.0)
    return {"beta": beta, "sse": sse, "inv_diag": inv_diag, "ok": ok}


# Exact Gaussian likelihood of a stationary AR(p) with a mean.

def each(solve: Callable[..., np.ndarray], *stacks: np.ndarray) -> np.ndarray:
    """``solve`` a batch of matrix problems; those without a solution are NaN and don't fail the others."""
    try:
        return solve(*stacks)
    except np.linalg.LinAlgError:
        size = len(stacks[0])
        if size == 1:
            return np.full_like(stacks[-1], np.nan)
        # Halving finds the failing ones in few steps.
        return np.concatenate([each(solve, *[s[:size // 2] for s in stacks]), each(solve, *[s[size // 2:] for s in stacks])])


def pacf_to_ar(r: np.ndarray) -> np.ndarray:
    """AR coefficients [B,p] from partial autocorrelations in (-1, 1) (Durbin-Levinson)."""
    b, p = r.shape
    phi = np.zeros((b, p))
    for k in range(p):
        prev = phi[:, :k].copy()
        phi[:, k] = r[:, k]
        if k:
            phi[:, :k] = prev - r[:, k:k + 1] * prev[:, ::-1]
    return phi


def ar_to_pacf(phi: np.ndarray) -> np.ndarray:
    """Partial autocorrelations of AR coefficients (step-down); NaN when not stationary."""
    b, p = phi.shape
    cur = phi.copy()
    r = np.zeros((b, p))
    for k in range(p - 1, -1, -1):
        rk = cur[:, k].copy()
        r[:, k] = rk
        if k:
            denom = 1.0 - rk ** 2
            bad = np.abs(rk) >= 1.0
            denom = np.where(bad, np.nan, denom)
            head = cur[:, :k]
            cur[:, :k] = (head + rk[:, None] * head[:, ::-1]) / denom[:, None]
    r[~np.isfinite(r).all(axis=1)] = np.nan
    r[np.any(np.abs(r) >= 1.0, axis=1)] = np.nan
    return r


def unit_autocovariances(phi: np.ndarray) -> np.ndarray:
    """Autocovariances gamma_0..gamma_p [B,p+1] of the AR with unit innovation variance."""
    b, p = phi.shape
    a = np.tile(np.eye(p + 1), (b, 1, 1))
    for k in range(p + 1):
        for i in range(1, p + 1):
            a[:, k, abs(k - i)] -= phi[:, i - 1]
    rhs = np.zeros((b, p + 1))
    rhs[:, 0] = 1.0
    return each(np.linalg.solve, a, rhs[:, :, None])[:, :, 0]


class ExactAR:
    """Batch of AR(p) exact-likelihood problems on padded series of differences.

    ``d`` [B,N] holds each problem's values left-aligned; ``length`` [B] their
    counts (each at least ``p + 1``).
    """

    def __init__(self, d: np.ndarray, length: np.ndarray, p: int):
        self.p = p
        self.d = d
        self.n = length.astype(float)
        b, width = d.shape
        t = np.arange(p, width)
        self.mask = (t[None, :] < length[:, None]).astype(float)
        self.tail = np.where(self.mask > 0, d[:, p:], 0.0)
        lags = np.stack([d[:, p - i:width - i] for i in range(1, p + 1)], axis=2)
        self.lags = np.where(self.mask[:, :, None] > 0, lags, 0.0)
        self.head = d[:, :p]
        self.m = self.mask.sum(axis=1)

    def profile(self, phi: np.ndarray, rows: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Mean, residual sum and log-determinant at ``phi`` with mean and variance profiled out.

        ``rows`` selects the problems ``phi`` belongs to (all by default).
        """
        if rows is None:
            rows = np.arange(self.d.shape[0])
        p = self.p
        gam = unit_autocovariances(phi)
        idx = np.abs(np.arange(p)[:, None] - np.arange(p)[None, :])
        v = gam[:, idx]
        chol = each(np.linalg.cholesky, v)
        logdet = 2.0 * np.log(np.einsum("bii->bi", chol)).sum(axis=1)
        head = self.head[rows]
        ones = np.ones((phi.shape[0], p))
        sol = each(np.linalg.solve, v, np.stack([ones, head], axis=2))
        q2 = np.einsum("bi,bi->b", ones, sol[:, :, 0])
        q1 = np.einsum("bi,bi->b", ones, sol[:, :, 1])
        q0 = np.einsum("bi,bi->b", head, sol[:, :, 1])
        mask = self.mask[rows]
        e = (self.tail[rows] - np.einsum("bti,bi->bt", self.lags[rows], phi)) * mask
        a = 1.0 - phi.sum(axis=1)
        c = q0 + (e ** 2).sum(axis=1)
        bb = q1 + a * e.sum(axis=1)
        aa = q2 + a ** 2 * self.m[rows]
        mu = bb / aa
        s = np.maximum(c - bb ** 2 / aa, 1e-300)
        return {"mu": mu, "s": s, "logdet": logdet}

    def objective(self, u: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Negative profiled log-likelihood (without constants) of problems ``rows`` at ``u``."""
        phi = pacf_to_ar(np.tanh(u))
        prof = self.profile(phi, rows)
        f = 0.5 * self.n[rows] * np.log(prof["s"] / self.n[rows]) + 0.5 * prof["logdet"]
        return np.where(np.isfinite(f), f, np.inf)

    def loglik(self, mu: np.ndarray, phi: np.ndarray) -> np.ndarray:
        """Log-likelihood at (mu, phi) with only the innovation variance profiled out."""
        p = self.p
        gam = unit_autocovariances(phi)
        idx = np.abs(np.arange(p)[:, None] - np.arange(p)[None, :])
        v = gam[:, idx]
        logdet = np.linalg.slogdet(v)[1]
        x_head = self.head - mu[:, None]
        q0 = np.einsum("bi,bi->b", x_head, each(np.linalg.solve, v, x_head[:, :, None])[:, :, 0])
        a = 1.0 - phi.sum(axis=1)
        e = (self.tail - np.einsum("bti,bi->bt", self.lags, phi) - (mu * a)[:, None]) * self.mask
        s = q0 + (e ** 2).sum(axis=1)
        n = self.n
        return -0.5 * n * (math.log(2 * math.pi) + 1.0) - 0.5 * n * np.log(s / n) - 0.5 * logdet


def exact_ar_standard_errors(series: list[np.ndarray], mu: np.ndarray, phi: np.ndarray,
                             p: int = 5, d: int = 1) -> np.ndarray:
    """Standard errors [B, 1 + p] of (mean, phi) from the numerical observed information.

    The Hessian of the log-likelihood (variance profiled out) is taken by
    central differences at the fitted values; rows whose information matrix
    is not positive definite are NaN.
    """
    b = len(series)
    diffs = [np.diff(np.asarray(x, dtype=float), n=d) for x in series]
    n_obs = np.array([len(x) for x in diffs])
    width = int(n_obs.max()) if b else 0
    pad = np.zeros((b, width))
    for row, x in enumerate(diffs):
        pad[row, :len(x)] = x
    model = ExactAR(pad, n_obs, p)
    theta = np.column_stack([mu, phi])
    k = theta.shape[1]
    step = 1e-4 * np.maximum(1.0, np.abs(theta))

    def f(t):
        return model.loglik(t[:, 0], t[:, 1:])

    hess = np.zeros((b, k, k))
    base = f(theta)
    for i in range(k):
        ei = np.zeros((b, k))
        ei[:, i] = step[:, i]
        hess[:, i, i] = (f(theta + ei) - 2 * base + f(theta - ei)) / step[:, i] ** 2
        for j in range(i + 1, k):
            ej = np.zeros((b, k))
            ej[:, j] = step[:, j]
            val = (f(theta + ei + ej) - f(theta + ei - ej) - f(theta - ei + ej) + f(theta - ei - ej))
            hess[:, i, j] = hess[:, j, i] = val / (4 * step[:, i] * step[:, j])
    se = np.full((b, k), np.nan)
    for row in range(b):
        info = -hess[row]
        if np.all(np.isfinite(info)):
            try:
                cov = np.linalg.inv(info)
            except np.linalg.LinAlgError:
                continue
            diag = np.diag(cov)
            if np.all(diag > 0):
                se[row] = np.sqrt(diag)
    return se


def _gradient(fun, u: np.ndarray, rows: np.ndarray, h: float = 1e-6) -> np.ndarray:
    b, p = u.shape
    g = np.zeros((b, p))
    for i in range(p):
        step = np.zeros(p)
        step[i] = h
        g[:, i] = (fun(u + step, rows) - fun(u - step, rows)) / (2 * h)
    return g


def minimise(fun, u0: np.ndarray, iterations: int = 200, gtol: float = 1e-5) -> np.ndarray:
    """Batched BFGS with backtracking; each step evaluates only the problems still moving.

    ``fun(u, rows)`` evaluates problems ``rows`` at points ``u``.
    """
    b, p = u0.shape
    everyone = np.arange(b)
    u = u0.copy()
    f = fun(u, everyone)
    g = _gradient(fun, u, everyone)
    h = np.tile(np.eye(p), (b, 1, 1))
    active = np.isfinite(f)
    steps = 0.5 ** np.arange(0, 30)
    eye = np.eye(p)
    for _ in range(iterations):
        active &= np.abs(g).max(axis=1) > gtol
        rows = np.flatnonzero(active)
        if not len(rows):
            break
        ga, ha, ua, fa = g[rows], h[rows], u[rows], f[rows]
        direction = -np.einsum("bij,bj->bi", ha, ga)
        slope = np.einsum("bi,bi->b", direction, ga)
        uphill = slope >= 0
        if uphill.any():
            ha[uphill] = eye
            direction[uphill] = -ga[uphill]
            slope[uphill] = -np.einsum("bi,bi->b", ga[uphill], ga[uphill])
        chosen = np.zeros(len(rows))
        f_new = fa.copy()
        pending = np.ones(len(rows), dtype=bool)
        for alpha in steps:
            if not pending.any():
                break
            sel = np.flatnonzero(pending)
            trial = fun(ua[sel] + alpha * direction[sel], rows[sel])
            good = trial <= fa[sel] + 1e-4 * alpha * slope[sel]
            chosen[sel[good]] = alpha
            f_new[sel[good]] = trial[good]
            pending[sel[good]] = False
        moved = chosen > 0
        active[rows[~moved]] = False
        if not moved.any():
            break
        rows_m = rows[moved]
        s = chosen[moved, None] * direction[moved]
        u_new = ua[moved] + s
        g_new = _gradient(fun, u_new, rows_m)
        y = g_new - ga[moved]
        sy = np.einsum("bi,bi->b", s, y)
        hm = ha[moved]
        upd = sy > 1e-12
        if upd.any():
            rho = 1.0 / np.where(upd, sy, 1.0)
            left = eye - rho[:, None, None] * s[:, :, None] * y[:, None, :]
            right = eye - rho[:, None, None] * y[:, :, None] * s[:, None, :]
            new_h = left @ hm @ right + rho[:, None, None] * s[:, :, None] * s[:, None, :]
            hm = np.where(upd[:, None, None], new_h, hm)
        h[rows] = ha
        h[rows_m] = hm
        u[rows_m] = u_new
        f[rows_m] = f_new[moved]
        g[rows_m] = g_new
    return u


def fit_exact_ar(series: list[np.ndarray], p: int = 5, d: int = 1,
                 min_obs: int = 7) -> dict[str, np.ndarray]:
    """Exact-likelihood AR(p) fits of the ``d``-th differences of each series.

    Returns per series: n_obs, mu, phi [B,p], sigma2, loglik and ok. Series with
    fewer than ``min_obs`` differences or constant differences are not fit.
    Starts from the conditional least-squares estimate, reparametrised through
    partial autocorrelations so every iterate is stationary.
    """
    b = len(series)
    diffs = [np.diff(np.asarray(s, dtype=float), n=d) for s in series]
    n_obs = np.array([len(x) for x in diffs])
    ok = n_obs >= min_obs
    # Differences that vary only by the rounding of the values are constant.
    ok &= np.array([bool(len(x)) and float(np.ptp(x)) > 1e-12 * float(np.abs(s).max())
                    for x, s in zip(diffs, series)])
    out = {"n_obs": n_obs, "mu": np.full(b, np.nan), "phi": np.full((b, p), np.nan),
           "sigma2": np.full(b, np.nan), "loglik": np.full(b, np.nan), "ok": ok.copy()}
    idx = np.flatnonzero(ok)
    if not len(idx):
        return out
    width = int(n_obs[idx].max())
    pad = np.zeros((len(idx), width))
    for row, i in enumerate(idx):
        pad[row, :n_obs[i]] = diffs[i]
    model = ExactAR(pad, n_obs[idx], p)
    start = _start_values(model)
    u = minimise(model.objective, start)
    phi = pacf_to_ar(np.tanh(u))
    prof = model.profile(phi)
    out["ok"][idx] = np.isfinite(prof["logdet"])
    n = n_obs[idx].astype(float)
    sigma2 = prof["s"] / n
    loglik = -0.5 * n * (math.log(2 * math.pi) + 1.0) - 0.5 * n * np.log(sigma2) - 0.5 * prof["logdet"]
    out["mu"][idx] = prof["mu"]
    out["phi"][idx] = phi
    out["sigma2"][idx] = sigma2
    out["loglik"][idx] = loglik
    return out


def _start_values(model: ExactAR) -> np.ndarray:
    """Unconstrained start from conditional least squares, or 0 where that is not stationary.

    The least-squares systems of the whole batch are built from the padded
    lag tensor and solved together.
    """
    p = model.p
    b = model.lags.shape[0]
    xtx = np.zeros((b, p + 1, p + 1))
    xtx[:, 0, 0] = model.m
    xtx[:, 0, 1:] = xtx[:, 1:, 0] = model.lags.sum(axis=1)
    xtx[:, 1:, 1:] = np.einsum("bti,btj->bij", model.lags, model.lags)
    xty = np.zeros((b, p + 1))
    xty[:, 0] = model.tail.sum(axis=1)
    xty[:, 1:] = np.einsum("bti,bt->bi", model.lags, model.tail)
    ridge = 1e-10 * np.einsum("bii->b", xtx)[:, None, None] * np.eye(p + 1)
    try:
        coef = np.linalg.solve(xtx + ridge, xty[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        return np.zeros((b, p))
    r = ar_to_pacf(coef[:, 1:])
    good = np.all(np.isfinite(r), axis=1)
    start = np.zeros((b, p))
    start[good] = np.arctanh(np.clip(r[good], -0.95, 0.95))
    return start


def normal_two_sided_p(z: np.ndarray) -> np.ndarray:
    """Two-sided normal p-values ``P(|Z| > |z|)``."""
    return np.array([math.erfc(abs(v) / math.sqrt(2.0)) if np.isfinite(v) else np.nan for v in z])
