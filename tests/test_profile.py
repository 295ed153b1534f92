"""Column summaries and backgrounds against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from timelines.operators.profile import describe, non_null_counts


def test_describe_gives_exact_interpolated_quartiles(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"a": rng.integers(0, 9, 201) / 2, "b c": rng.normal(size=201), "few": [1.0, 2, 3, 4] + [None] * 197,
                         "one": [5.0] + [None] * 200, "none": [None] * 201})
    df = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(),
                               "a double, `b c` double, few double, one double, none double").repartition(4)
    got = describe(df, list(rows)).toPandas().set_index("feature")
    want = rows.astype(float).describe().T
    assert got.loc["few", "q25"] == 1.75 and got.loc["none", "n"] == 0
    for mine, theirs in zip(("n", "mean", "sd", "min", "q25", "median", "q75", "max"), want.columns):
        assert got.loc[list(rows), mine].astype(float).to_numpy() == pytest.approx(want[theirs].to_numpy(), nan_ok=True)
    counts = [(r["rank"], r["column_name"], r["n_present"]) for r in non_null_counts(df, exclude=["b c"]).collect()]
    assert counts == [(1, "a", 201), (2, "few", 4), (3, "one", 1), (4, "none", 0)]
