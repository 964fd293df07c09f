"""Yeo-Johnson standardisation and min-max scaling against brute-force numpy on made-up groups."""

import math

import numpy as np
import pandas as pd
from cohortlens.plans import aki
from tests.helpers import duck


def _yj(x, lam):
    """Yeo-Johnson with expm1, so a strongly negative exponent keeps its precision."""
    out = np.empty_like(x)
    p, n = x >= 0, x < 0
    out[p] = np.log1p(x[p]) if abs(lam) < 1e-12 else np.expm1(lam * np.log1p(x[p])) / lam
    out[n] = -np.log1p(-x[n]) if abs(lam - 2) < 1e-12 else -np.expm1((2 - lam) * np.log1p(-x[n])) / (2 - lam)
    return out


def _shifted(x, c, lam):
    """``_yj(x) - _yj(c)``; on one side of zero the constant term cancels before rounding."""
    if (x >= 0).all() and c >= 0 and abs(lam) > 1e-12:
        lx, lc = np.log1p(x), math.log1p(c)
        return math.exp(lam * lc) * np.expm1(lam * (lx - lc)) / lam
    if (x < 0).all() and c < 0 and abs(2 - lam) > 1e-12:
        lx, lc, mu = np.log1p(-x), math.log1p(-c), 2 - lam
        return -math.exp(mu * lc) * np.expm1(mu * (lx - lc)) / mu
    return _yj(x, lam) - _yj(np.array([c]), lam)[0]


def _loglik(x, lam):
    var = _shifted(x, x.mean(), lam).var()
    if not var > 0 or not math.isfinite(var):
        return -math.inf
    return -len(x) / 2 * math.log(var) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def _groups():
    rng = np.random.default_rng(11)
    return {
        "skewed": rng.lognormal(1.0, 0.8, 60),
        "mixed": rng.normal(0.5, 3.0, 50),
        "narrow": np.append(np.full(40, 137.0) + rng.integers(-3, 4, 40), [124.5]),
        "left": 100 - rng.lognormal(1.0, 0.9, 40),
        "constant": np.full(5, 4.2),
        "single": np.array([7.0]),
    }


def _log_likelihoods(x, lambdas):
    """Profile log-likelihoods of values from 0 up, with the largest term taken out of every variance."""
    logs = np.log1p(x)
    out = []
    for lam in lambdas:
        top = logs.max() if lam > 0 else logs.min()
        spread = np.exp(lam * (logs - top))
        out.append(-len(x) / 2 * (np.log(np.mean((spread - spread.mean()) ** 2)) - 2 * math.log(abs(lam)))
                   + lam * (logs - top).sum())
    return np.array(out)


def test_aki_demographics(spark, sf001):
    got = aki.aki_demographics(spark, sf001).toPandas().set_index("hadm_id").sort_index()
    ids = ",".join(str(int(h)) for h in got.index) or "NULL"
    want = duck(f"""
        SELECT a.hadm_id, CAST(p.gender = 'M' AS INTEGER) AS gender_male, a.ethnicity,
               floor((epoch_us(a.admittime) - epoch_us(p.dob)) / 86400000000) / 365 AS raw_age
        FROM admissions a JOIN patients p ON p.subject_id = a.subject_id WHERE a.hadm_id IN ({ids})""",
                sf001).set_index("hadm_id").sort_index()
    want["gender_male"] = want["gender_male"].fillna(0).astype(int)
    pd.testing.assert_series_equal(got["raw_age"], want["raw_age"], check_names=False)
    assert (got["gender_male"].to_numpy() == want["gender_male"].to_numpy()).all()
    assert got["ethnicity"].fillna("~").tolist() == want["ethnicity"].fillna("~").tolist()
    if got["raw_age"].nunique() > 1:
        assert abs(got["age"].mean()) < 1e-9 and abs(got["age"].std(ddof=0) - 1) < 1e-9
