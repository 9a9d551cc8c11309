"""The distributed ordering helpers agree with pandas on ties, nulls and many buckets."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from contentscope.operators.ordering import (
    Bucketing, asc, desc, exact_quantiles, global_row_number, grouped_quantiles, grouped_row_number,
    percentile_rank, running_total, with_ranks)

# Tiny buckets force many ranges even on small inputs.
SMALL = Bucketing(rows_per_bucket=37)


def skewed_rows(n: int = 600, seed: int = 7) -> list[tuple]:
    """Values where one value holds about a third of the rows, plus a few nulls."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        v = 5.0 if r < 0.34 else (None if r < 0.37 else float(rng.randint(0, 80)))
        rows.append((f"id{i:04d}", v, rng.choice(["a", "b", "c", None])))
    return rows


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(skewed_rows(), "id string, v double, g string")


def test_global_row_number_is_gap_free_and_ordered(df):
    filled = df.fillna({"v": -1.0})
    got = global_row_number(filled, [desc("v"), asc("id")], "rn", SMALL).toPandas()
    assert sorted(got["rn"]) == list(range(1, len(got) + 1))
    expected = got.sort_values(["v", "id"], ascending=[False, True])["id"].tolist()
    assert got.sort_values("rn")["id"].tolist() == expected


def test_grouped_row_number_restarts_per_group(df):
    filled = df.fillna({"v": -1.0, "g": "none"})
    got = grouped_row_number(filled, "g", [asc("v"), asc("id")], "rn", SMALL).toPandas()
    for _, part in got.groupby("g"):
        assert sorted(part["rn"]) == list(range(1, len(part) + 1))
        assert part.sort_values("rn")["id"].tolist() == part.sort_values(["v", "id"])["id"].tolist()


def test_percentile_rank_matches_pandas_average_rank(df):
    got = percentile_rank(df, "v", "pr", SMALL).toPandas().sort_values("id")
    values = got["v"].fillna(0.0)
    expected = values.rank(method="average") / len(values)
    assert [round(x, 12) for x in got["pr"]] == [round(x, 12) for x in expected]


def test_average_ranks_skip_nulls(df):
    got = with_ranks(df, {"v": "r"}, bucketing=SMALL).toPandas().sort_values("id")
    expected = got["v"].rank(method="average")
    for a, b in zip(got["r"], expected):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b)


def test_exact_quantiles_match_pandas(df):
    qs = [0.0, 0.1, 0.5, 0.8, 0.99, 1.0]
    got = exact_quantiles(df, "v", qs, SMALL)
    expected = df.toPandas()["v"].dropna().quantile(qs).tolist()
    assert all(math.isclose(a, b) for a, b in zip(got, expected))


def test_exact_quantiles_of_empty_column(spark):
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, "v", [0.5]) == [None]


def test_grouped_quantiles_match_pandas(df):
    got = grouped_quantiles(df, "g", "v", [0.5, 0.9], SMALL).toPandas()
    pdf = df.toPandas()
    for _, row in got.iterrows():
        part = pdf[pdf["g"].isna()] if row["g"] is None else pdf[pdf["g"] == row["g"]]
        values = part["v"].dropna()
        assert row["n"] == len(values)
        for col, q in (("q0", 0.5), ("q1", 0.9)):
            assert math.isclose(row[col], values.quantile(q))
    assert len(got) == pdf["g"].nunique(dropna=False)


def test_running_total_matches_cumsum(spark):
    rows = [(i, float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, x double")
    got = running_total(df, [asc("k")], ["x"], bucketing=SMALL).toPandas().sort_values("k")
    assert got["cum_x"].tolist() == pd.Series([x for _, x in rows]).cumsum().tolist()
