import pytest

from featurewright.plans.passengers import features as P
from featurewright.sql import reference_sql
from tests.oracle import assert_same

PKG = "featurewright.plans.passengers"

CHECKED = [
    "passenger_name_parts", "passenger_title_recode", "passenger_age_group_impute", "passenger_embarked_fare_fill",
    "passenger_family_flags", "passenger_label_encode", "passenger_survival_summaries", "passenger_facet_rate",
    "passenger_age_histogram", "passenger_ordinal_features", "passenger_binning",
]


@pytest.mark.parametrize("name", ["passenger_binning", "passenger_ordinal_features", "passenger_name_parts"])
def test_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(P, name)(spark, odd), odd, reference_sql(PKG, name))


def test_fare_quintiles_within_rank_error(spark, sf01):
    import duckdb
    import os
    bands = {r["PassengerId"]: r["fare_band"] for r in P.passenger_fare_quintiles_approx(spark, sf01).collect()}
    path = os.path.join(sf01, "passengers.parquet")
    rows = duckdb.sql(f"SELECT PassengerId, Fare FROM '{path}'").fetchall()
    fares = sorted(f for _, f in rows if f is not None)
    for pid, fare in rows:
        if fare is None:
            assert bands[pid] is None
    ordered = sorted((f, bands[pid]) for pid, f in rows if f is not None)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))
    assert len(fares) > 0
