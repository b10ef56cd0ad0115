import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators.quantiles import exact_quantiles, grouped_exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1]

finite = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e300, max_value=1e300)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(finite, st.sampled_from([0.0, 1.0, 2.5, 2.5, 1e-9, -3.0])),
                min_size=1, max_size=60))
def test_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], PROBS, buckets=8)["x"]
    expected = np.percentile(np.array(values), [p * 100 for p in PROBS])
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, rel=1e-12, abs=1e-300) or (np.isinf(e))


def test_many_columns_nulls_and_duplicates(spark):
    rng = np.random.default_rng(7)
    a = np.round(rng.lognormal(3, 2, 5000), 2)
    b = rng.integers(-5, 5, 5000).astype(float)
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    rows += [(float("nan"), None)] * 3
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75], buckets=16)
    b_kept = np.array([r[1] for r in rows if r[1] is not None])
    assert got["a"] == pytest.approx(np.percentile(a, [25, 50, 75]).tolist())
    assert got["b"] == pytest.approx(np.percentile(b_kept, [25, 50, 75]).tolist())


def test_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 5.0), (None, 5.0)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5])
    assert got == {"a": [None], "b": [5.0]}


def test_infinities(spark):
    inf = float("inf")
    df = spark.createDataFrame([(v,) for v in (-inf, 1.0, 2.0, 3.0, inf)], "x double")
    assert exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 0.75, 1.0])["x"] == [-inf, 1.0, 2.0, 3.0, inf]
    wide = spark.createDataFrame([(v,) for v in (1.0, 1e300, inf, inf)], "x double")
    # interpolating between 1e300 and +inf gives +inf (NumPy's formula gives NaN there)
    assert exact_quantiles(wide, ["x"], [0.25, 0.5])["x"] == [np.percentile([1.0, 1e300], 75), inf]


def test_values_close_to_zero(spark):
    values = [10.0 ** -k for k in range(0, 300, 3)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_quantiles(df, ["x"], [0.0, 1.0])["x"] == [min(values), max(values)]


def test_null_group_has_quantiles(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, x double")
    found = {r.g: list(r.quantiles) for r in grouped_exact_quantiles(df, ["g"], "x", [0.5]).collect()}
    assert found == {None: [2.0], "a": [5.0]}
