import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators import quality as q

values = st.one_of(st.none(), st.integers(-2, 9))
fares = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 30, allow_nan=False))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), values, fares, fares),
                min_size=0, max_size=25)

RULES = [q.expect_column_values_to_be_between("passengers", 1, 6),
         q.expect_row_values_to_be_complete(),
         q.expect_column_values_to_be_unique("trip_id"),
         q.expect_column_pair_values_a_to_be_greater_than_or_equal_b("total", "fare"),
         q.expect_table_row_count_to_be_between(1, None),
         q.expect_table_columns_to_match_ordered_list(["trip_id", "passengers", "fare", "total"])]


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_force(data):
    n = len(data)

    def result(success, miss, unexpected, checked, observed=None):
        pct = None if unexpected is None or not checked else 100.0 * unexpected / checked
        return (success, n, miss, unexpected, pct, observed)

    ids = [r[0] for r in data if r[0] is not None]
    repeated = sum(1 for r in data if r[0] is not None and ids.count(r[0]) > 1)
    id_missing = sum(1 for r in data if r[0] is None)
    p_missing = sum(1 for r in data if r[1] is None)
    p_bad = sum(1 for r in data if r[1] is not None and not 1 <= r[1] <= 6)
    incomplete = sum(1 for r in data if any(missing(v) for v in r))
    pair_missing = sum(1 for r in data if missing(r[2]) or missing(r[3]))
    pair_bad = sum(1 for r in data if not (missing(r[2]) or missing(r[3])) and r[3] < r[2])
    return [result(p_bad == 0, p_missing, p_bad, n - p_missing),
            result(incomplete == 0, None, incomplete, n),
            result(repeated == 0 and id_missing == 0, id_missing, repeated, n - id_missing),
            result(pair_bad == 0, pair_missing, pair_bad, n - pair_missing),
            (n >= 1, n, None, None, None, str(n)),
            (True, n, None, None, None, "trip_id,passengers,fare,total")]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_rules_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "trip_id long, passengers long, fare double, total double")
    got = [(r.success, r.element_count, r.missing_count, r.unexpected_count, r.unexpected_percent,
            r.observed_value) for r in q.validate(df, RULES).collect()]
    expected = brute_force(data)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:4] == e[:4] and g[5] == e[5]
        assert (g[4] is None and e[4] is None) or math.isclose(g[4], e[4])
