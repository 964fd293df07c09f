"""Forward as-of pairing against a brute-force scan, with a hot entity, exact-gap times and a null time."""

import datetime as dt
import random

import pytest

from cohortlens.operators.asof import forward_partner


@pytest.mark.parametrize("hours", [6, 48])
def test_forward_partner_matches_brute_force(spark, hours):
    rng = random.Random(5)
    base = dt.datetime(2100, 1, 1)
    rows = []
    for e in range(6):
        n = 400 if e == 0 else rng.randint(0, 30)  # entity 0 holds most rows
        for _ in range(n):
            step = rng.choice([0, 6, 12, 48, 96]) * rng.randint(0, 6) + rng.choice([0, 0, 0.5, 3])
            rows.append((e, base + dt.timedelta(hours=step), float(rng.randint(0, 5))))
    rows.append((1, None, 9.0))
    df = spark.createDataFrame(rows, "e long, t timestamp_ntz, v double")
    got = forward_partner(df, "e", "t", ["v"], hours).collect()
    assert len(got) == len(rows)
    gap = dt.timedelta(hours=hours)
    for r in got:
        later = [(t, v) for e, t, v in rows
                 if e == r["e"] and r["t"] is not None and t is not None and t >= r["t"] + gap]
        assert (r["partner_t"], r["partner_v"]) == (min(later) if later else (None, None))


def test_running_totals_by_entity_matches_brute_force(spark):
    from cohortlens.operators.cumulative import running_totals_by_entity

    rng = random.Random(9)
    base = dt.datetime(2100, 1, 1)
    rows = []
    for e in range(4):
        for i in range(300 if e == 0 else rng.randint(1, 20)):  # entity 0 spans many day buckets
            rows.append((e, base + dt.timedelta(hours=rng.randint(0, 200)), float(rng.randint(0, 4)), e * 1000 + i))
    df = spark.createDataFrame(rows, "e long, t timestamp_ntz, v double, rid long")
    got = running_totals_by_entity(df, "e", "t", ["t", "v", "rid"], ["v"], bucket_hours=24, count_as="seq").collect()
    assert len(got) == len(rows)
    for r in got:
        before = [x for x in rows if x[0] == r["e"] and (x[1], x[2], x[3]) <= (r["t"], r["v"], r["rid"])]
        assert r["cum_v"] == sum(x[2] for x in before) and r["seq"] == len(before)
