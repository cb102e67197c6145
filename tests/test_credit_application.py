import pytest

from featurewright.plans.credit import application as A
from featurewright.sql import reference_sql

PKG = "featurewright.plans.credit"

CHECKED = [
    "application_cleaning",
    "income_by_organisation_median",
    "application_ratio_features",
    "application_class_flags",
    "application_binary_factorize",
    "identity_cluster_ids",
    "credit_identity_links",
    "credit_identity_link_rates",
    "employment_days_regression_impute",
    "credit_kfold_assign",
    "credit_stratified_kfold_assign",
    "ext_source_auc",
    "application_column_profile",
    "application_describe_categorical",
    "application_correlation_ranking",
]


def test_approximate_median_within_rank_error(spark, sf01):
    import duckdb

    sql = reference_sql(PKG, "income_by_organisation_median").replace(
        "quantile_cont(CASE WHEN AMT_INCOME_TOTAL > 1e8 THEN NULL ELSE AMT_INCOME_TOTAL END, 0.5)",
        "list(CASE WHEN AMT_INCOME_TOTAL > 1e8 THEN NULL ELSE AMT_INCOME_TOTAL END)")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW applications AS SELECT * FROM '{sf01}/applications.parquet'")
    values = {r[0]: sorted(v for v in r[2] if v is not None) for r in con.sql(sql).fetchall()}
    for r in A.income_by_organisation_approx(spark, sf01).collect():
        vals = values[r["ORGANIZATION_TYPE"]]
        assert r["n_income"] == len(vals)
        if not vals:
            assert r["median_income"] is None
            continue
        lo = 1 + sum(v < r["median_income"] for v in vals)
        hi = sum(v <= r["median_income"] for v in vals)
        target, slack = (len(vals) + 1) / 2, 0.01 * len(vals) + 1
        assert lo - slack <= target <= hi + slack
