"""Distribution tails and small exact tests, vectorised for Arrow UDFs.

Spark has no ``erf``, Student-t or Shapiro-Wilk function, so these run in
pandas UDFs over Arrow batches.  Each helper is a short closed-form or
series computation on one value (or one bounded series) at a time.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_SQRT2 = math.sqrt(2.0)
_STD_NORMAL = NormalDist()


def normal_two_sided(z: float | None) -> float | None:
    """Two-sided standard-normal tail probability of ``z``."""
    if z is None or not math.isfinite(z):
        return None if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / _SQRT2)


def normal_upper(z: float) -> float:
    return 0.5 * math.erfc(z / _SQRT2)


# Gauss-Legendre rule on [0, 1], shared by the Student-t integrals.
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)
_NODES, _WEIGHTS = (_NODES + 1.0) / 2.0, _WEIGHTS / 2.0
_TAIL_END = 6.5     # exp(-6.5 ** 2) is below double precision


def _log_t_constant(df: float) -> float:
    """log C of the Student-t density; beyond 1000 degrees by its series in 1/df, as the gammas cancel."""
    if df > 1000:
        return -math.log(2 * math.pi) / 2 - 1 / (4 * df) + 1 / (24 * df ** 3)
    return math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(df * math.pi) / 2


def student_t_two_sided_many(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided Student-t tail probabilities; NaN where an input is NaN or ``df`` is not positive.

    With the density f(s) = C (1 + s^2/df)^(-(df+1)/2), small |t| integrate f
    over [0, |t|].  For larger |t| the tail is integrated over r, where
    1 + s^2/df = (1 + t^2/df) exp(2 r^2/df): the integrand becomes a smooth
    function times exp(-r^2), so relative precision holds far into the tail.
    """
    t, df = np.abs(np.asarray(t, dtype=float)), np.asarray(df, dtype=float)
    out = np.where(np.isnan(t) | ~(df > 0), np.nan, 0.0)
    use = np.isfinite(t) & (df > 0) & np.isfinite(df)
    limit = np.isfinite(t) & np.isposinf(df)
    out[limit] = [normal_two_sided(v) for v in t[limit]]
    t, df = t[use, None], df[use, None]
    log_c = np.array([_log_t_constant(v) for v in df[:, 0]])
    s = np.minimum(t, 1.0) * _NODES
    centre = np.minimum(t[:, 0], 1.0) * (np.exp(-(df + 1) / 2 * np.log1p(s * s / df)) @ _WEIGHTS)
    r = _TAIL_END * _NODES
    far = np.maximum(t, 1.0)
    smooth = 2 * r * np.exp(-r * r) / np.sqrt(far * far - df * np.expm1(-2 * r * r / df))
    tail = _TAIL_END * (smooth @ _WEIGHTS) * np.exp((1 - df[:, 0]) / 2 * np.log1p(far[:, 0] ** 2 / df[:, 0]))
    out[use] = np.where(t[:, 0] <= 1.0, 1.0 - 2 * np.exp(log_c) * centre, 2 * np.exp(log_c) * tail)
    return np.clip(out, 0.0, 1.0)


def student_t_two_sided(t: float | None, df: float | None) -> float | None:
    """Two-sided Student-t tail probability with (possibly fractional) ``df``."""
    if t is None or df is None:
        return None
    p = float(student_t_two_sided_many(np.array([t]), np.array([df]))[0])
    return None if math.isnan(p) else p


# --- Shapiro-Wilk ------------------------------------------------------------
# Royston's approximation (1995).  Polynomials, constant term first: corrections of
# the two outermost weights in n^-1/2; then location and log scale of the transformed
# statistic, in n for up to 11 values and in log n beyond.
OUTERMOST = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
SECOND = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
FEW_LIMIT = [-2.273, 0.459]
FEW_LOCATION, FEW_LOG_SCALE = [0.544, -0.39978, 0.025054, -6.714e-4], [1.3822, -0.77857, 0.062767, -0.0020322]
MANY_LOCATION, MANY_LOG_SCALE = [-1.5861, -0.31082, -0.083751, 0.0038915], [-0.4803, -0.082676, 0.0030302]
SMALL_SAMPLE, LARGEST_SAMPLE = 11, 5000

_at = np.polynomial.polynomial.polyval


@lru_cache(maxsize=4096)
def normality_weights(n: int) -> np.ndarray:
    """Weights of n sorted values, of unit length: expected normal scores with corrected ends."""
    scores = np.array([_STD_NORMAL.inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)])
    weights = scores / np.linalg.norm(scores)
    if n == 3:
        return weights
    ends = 1 if n <= 5 else 2
    for place, correction in enumerate((OUTERMOST, SECOND)[:ends]):
        weights[-1 - place] += _at(n ** -0.5, correction)
        weights[place] = -weights[-1 - place]
    # The scores in between share the length that the ends leave.
    inner = slice(ends, n - ends)
    left = 1 - 2 * np.sum(weights[:ends] ** 2)
    weights[inner] = scores[inner] * math.sqrt(left / np.sum(scores[inner] ** 2))
    return weights


def shapiro_wilk_p(values) -> float:
    """Probability of a sample at least as far from normal; 1.0 where the test is undefined.

    W is the squared correlation of the sorted values with their weights.
    """
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if not 3 <= n <= LARGEST_SAMPLE or not np.isfinite(x).all() or x[0] == x[-1]:
        return 1.0
    x = x - x.mean()
    unexplained = 1 - (normality_weights(n) @ x) ** 2 / (x @ x)
    if unexplained <= 0:
        return 1.0
    if n == 3:  # W has a known distribution
        return float(np.clip(1 - 6 / math.pi * math.asin(math.sqrt(min(unexplained, 0.25))), 0, 1))
    distance = math.log(unexplained)
    if n > SMALL_SAMPLE:
        size, location, log_scale = math.log(n), MANY_LOCATION, MANY_LOG_SCALE
    else:
        size, location, log_scale = n, FEW_LOCATION, FEW_LOG_SCALE
        if distance >= (limit := _at(n, FEW_LIMIT)):
            return 0.0
        distance = -math.log(limit - distance)
    return normal_upper((distance - _at(size, location)) / math.exp(_at(size, log_scale)))


# --- Kendall trend test -----------------------------------------------------
def kendall_exact_p(n: int, discordant: int) -> float:
    """Two-sided exact p of Kendall's statistic without ties.

    In a random order, item j stands before 0 to j-1 of the earlier items with
    equal chance, so the number of discordant pairs is a sum of independent
    uniform variables.  Its distribution is only needed up to the nearer end.
    """
    nearer = min(discordant, n * (n - 1) // 2 - discordant)
    chance = np.zeros(nearer + 1)
    chance[0] = 1.0
    for j in range(2, n + 1):
        chance = np.convolve(chance, np.full(min(j, nearer + 1), 1.0 / j))[:nearer + 1]
    return min(1.0, 2.0 * float(chance.sum()))


def kendall_trend(values) -> tuple[float, float]:
    """(tau-b, two-sided p) of the pairs (i, x_i); (0, 1) when undefined."""
    x = np.asarray(values, dtype=float)
    n = x.size
    if n < 2:
        return 0.0, 1.0
    diff = np.sign(x[None, :] - x[:, None])
    upper = np.triu(diff, 1)
    con = int(np.sum(upper > 0))
    dis = int(np.sum(upper < 0))
    total = n * (n - 1) // 2
    _, counts = np.unique(x, return_counts=True)
    xtie = float(np.sum(counts * (counts - 1) / 2))
    if total - xtie == 0:
        return 0.0, 1.0
    tau = (con - dis) / math.sqrt(total * (total - xtie))
    ties = xtie > 0
    if not ties and (n <= 33 or min(dis, total - dis) <= 1):
        return tau, kendall_exact_p(n, dis)
    x1 = float(np.sum(counts * (counts - 1.0) * (2.0 * counts + 5.0)))
    var = (n * (n - 1.0) * (2.0 * n + 5.0) - x1) / 18.0
    if var <= 0:
        return tau, 1.0
    z = (con - dis) / math.sqrt(var)
    return tau, math.erfc(abs(z) / _SQRT2)


# --- Arrow UDFs ---------------------------------------------------------------
@F.pandas_udf(DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: normal_two_sided(None if pd.isna(v) else float(v))).astype("float64")


@F.pandas_udf(DoubleType())
def student_t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    p = student_t_two_sided_many(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(p).astype("Float64").mask(np.isnan(p))


@F.pandas_udf(DoubleType())
def shapiro_wilk_udf(values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else shapiro_wilk_p(v) for v in values], dtype="float64")


@F.pandas_udf(DoubleType())
def kendall_p_udf(values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else kendall_trend(v)[1] for v in values], dtype="float64")
