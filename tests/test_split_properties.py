"""Properties of the exact split and folds over random sizes and seeds."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldwork.operators.splitting import assign_folds, assign_test_rows, expected_test_rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    n=st.integers(min_value=1, max_value=400),
    fraction=st.sampled_from([0.2, 0.25, 0.3, 0.5]),
    k=st.integers(min_value=2, max_value=6),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_exact_sizes_disjoint_and_exhaustive(spark, n, fraction, k, seed):
    ids = spark.range(n).withColumnRenamed("id", "jobID")
    split = assign_test_rows(ids, test_fraction=fraction, seed=seed).collect()
    assert len(split) == n and len({r["jobID"] for r in split}) == n
    assert sum(r["is_test"] for r in split) == expected_test_rows(n, fraction)
    folds = assign_folds(ids, k=k, seed=seed).collect()
    sizes = [sum(1 for r in folds if r["fold"] == f) for f in range(1, k + 1)]
    assert sum(sizes) == n
    assert sizes == [n // k + (1 if f <= n % k else 0) for f in range(1, k + 1)]
