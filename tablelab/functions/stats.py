"""Distribution functions written as Spark expressions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def normal_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.lit(_INV_SQRT_2PI) * F.exp(F.lit(-0.5) * z * z)


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the inverse of the
# standard normal distribution function: central region (a, b), intermediate
# tail (c, d) and far tail (e, f), each from degree 0 upward.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
      4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
      1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
      2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF (AS 241, about 1e-16 relative accuracy)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    mid = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= F.lit(5.0), mid).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= F.lit(0.425), central).otherwise(tail)


def _poly_np(coefs: list[float], x: np.ndarray) -> np.ndarray:
    acc = np.full_like(x, coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + c
    return acc


def normal_quantile_array(p: np.ndarray) -> np.ndarray:
    """The same AS 241 inverse normal CDF on a NumPy array, for per-group pandas steps."""
    p = np.asarray(p, dtype=float)
    q = p - 0.5
    out = np.empty_like(p)
    central = np.abs(q) <= 0.425
    r = 0.180625 - q[central] ** 2
    out[central] = q[central] * _poly_np(_A, r) / _poly_np(_B, r)
    t = ~central
    r = np.sqrt(-np.log(np.minimum(p[t], 1.0 - p[t])))
    tail = np.where(r <= 5.0, _poly_np(_C, r - 1.6) / _poly_np(_D, r - 1.6), _poly_np(_E, r - 5.0) / _poly_np(_F, r - 5.0))
    out[t] = np.where(q[t] < 0, -tail, tail)
    return out


def chi_squared_tail(x: float, df: int) -> float:
    """Probability that a chi-squared variable with ``df`` degrees of freedom exceeds ``x``.

    Starts from one or two degrees of freedom, where the tail is known, and
    adds one term for every two more.
    """
    half = x / 2
    if half <= 0:
        return 1.0
    tail, shape = (math.erfc(math.sqrt(half)), 0.5) if df % 2 else (math.exp(-half), 1.0)
    while shape < df / 2:
        tail += math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        shape += 1
    return min(tail, 1.0)
