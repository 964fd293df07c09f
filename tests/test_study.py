"""Study tables against their reference SQL, and the baseline table and medians against pandas."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators.median import grouped_median
from tests.helpers import assert_same_rows


def test_grouped_median_with_one_large_group(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": np.where(rng.random(4001) < 0.9, "a", rng.choice(["b", "c"], 4001)),
                        "v": rng.integers(0, 300, 4001).astype(float)})
    got = grouped_median(spark.createDataFrame(pdf), ["g"], "v")
    assert_same_rows(got, pdf.groupby("g")["v"].median().rename("median").reset_index())
