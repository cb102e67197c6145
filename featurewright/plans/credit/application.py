"""Application table: cleaning, derived ratios, row statistics and flags.

Every query here starts from the applications table (train and test rows
together, a NULL ``TARGET`` marking a test application) and removes the
three junk categories first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import (
    arr_mean,
    arr_prod,
    arr_sum,
    col,
    count_nulls,
    flag,
    md5_bucket,
    present_values,
    safe_div,
)
from featurewright.operators.cleaning import exclude_values, outliers_to_null, sentinel_to_null
from featurewright.operators.encoding import (
    apply_codes,
    factorize,
    fit_first_appearance,
    fit_levels,
    known_levels,
    lookup,
    one_hot,
    one_hot_long,
    string_columns,
)
from featurewright.operators.metrics import exact_auc
from featurewright.operators.profiling import column_profile, correlation_ranking, describe_categorical, numeric_columns
from featurewright.operators.ranking import global_index, group_quantiles
from featurewright.sources.tables import read_table

# Junk rows removed before any feature work: (column, value) pairs.
JUNK_VALUES = {"CODE_GENDER": "XNA", "NAME_INCOME_TYPE": "Maternity leave", "NAME_FAMILY_STATUS": "Unknown"}

# Values strictly above / below these bounds are treated as recording errors.
UPPER_BOUNDS = {"OWN_CAR_AGE": 80, "AMT_INCOME_TOTAL": 1e8, "AMT_REQ_CREDIT_BUREAU_QRT": 10, "OBS_30_CNT_SOCIAL_CIRCLE": 40}
LOWER_BOUNDS = {"REGION_RATING_CLIENT_W_CITY": 0}

# Education and occupation levels that define the two social-class flags.
HIGH_EDUCATION = ["Academic degree", "Higher education"]
HIGH_OCCUPATIONS = [
    "Accountants", "Core staff", "HR staff", "High skill tech staff",
    "IT staff", "Managers", "Medicine staff", "Private service staff",
]
LOW_EDUCATION = ["Lower secondary", "Secondary / secondary special"]
LOW_OCCUPATIONS = [
    "Cleaning staff", "Cooking staff", "Drivers", "Laborers",
    "Low-skill Laborers", "Security staff", "Waiters/barmen staff",
]

# Two-level fields coded by first appearance.
BINARY_FIELDS = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]

DOC_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
LIVE_FLAGS = ["FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE", "FLAG_EMAIL"]
EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
# Document flags dropped from the feature block (almost always 0).
DROPPED_DOC_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in (2, 4, 5, 7, 9, 10, 12, 13, 14, 15, 17, 19, 20, 21)]

# Named ratios: output name -> (numerator, denominator).
RATIOS = {
    "EMPLOYED_TO_BIRTH_RATIO": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "INCOME_PER_FAM_MEMBERS": ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    "INC_PER_CHILD": ("AMT_INCOME_TOTAL", None),
    "CREDIT_TO_INCOME_RATIO": ("AMT_CREDIT", "AMT_INCOME_TOTAL"),
    "ANNUITY_TO_INCOME_RATIO": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "CREDIT_TO_ANNUITY_RATIO": ("AMT_CREDIT", "AMT_ANNUITY"),
    "CREDIT_TO_GOODS_RATIO": ("AMT_CREDIT", "AMT_GOODS_PRICE"),
    "NEW_CAR_TO_BIRTH_RATIO": ("OWN_CAR_AGE", "DAYS_BIRTH"),
    "NEW_CAR_TO_EMPLOY_RATIO": ("OWN_CAR_AGE", "DAYS_EMPLOYED"),
    "NEW_PHONE_TO_BIRTH_RATIO": ("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH"),
    "NEW_PHONE_TO_EMPLOY_RATIO": ("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED"),
}

IDENTITY_KEYS = ["REG_TO_BIR", "ID_TO_BIR", "CODE_GENDER", "REGION_POPULATION_RELATIVE"]


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def kept_applications(apps: DataFrame) -> DataFrame:
    """Applications without the junk gender, income-type and family-status values."""
    return exclude_values(apps, JUNK_VALUES)


def clean_applications(apps: DataFrame, label: str = "TARGET") -> DataFrame:
    """Kept applications with car age filled for non-owners, the missing-cell
    count, the employment placeholder removed and out-of-bound values nulled."""
    kept = kept_applications(apps)
    car_age = F.when(F.coalesce(col("FLAG_OWN_CAR") == "N", F.lit(False)), F.lit(0.0)).otherwise(col("OWN_CAR_AGE"))
    kept = kept.select(*[car_age.alias(f) if f == "OWN_CAR_AGE" else col(f) for f in kept.columns])
    kept = kept.select("*", count_nulls([c for c in apps.columns if c != label]).cast("int").alias("num_missing"))
    kept = sentinel_to_null(kept, ["DAYS_EMPLOYED"])
    return outliers_to_null(kept, above=UPPER_BOUNDS, below=LOWER_BOUNDS)


def application_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned application columns and the per-row missing-cell count."""
    cleaned = clean_applications(load_applications(spark, data_dir))
    return cleaned.select(
        "SK_ID_CURR", "TARGET", "OWN_CAR_AGE", "DAYS_EMPLOYED", "REGION_RATING_CLIENT_W_CITY",
        "AMT_INCOME_TOTAL", "AMT_REQ_CREDIT_BUREAU_QRT", "OBS_30_CNT_SOCIAL_CIRCLE", "num_missing",
    )


def organisation_income(cleaned: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Median cleaned income per organisation type (exact, or approximate at scale).

    ``approx_accuracy`` switches to ``percentile_approx``, whose rank error is ``n / accuracy``.
    """
    inc, org = col("AMT_INCOME_TOTAL"), "ORGANIZATION_TYPE"
    rows = cleaned.select(org, "AMT_INCOME_TOTAL").filter(col(org).isNotNull())
    if approx_accuracy is not None:
        median = F.percentile_approx(inc, 0.5, approx_accuracy).cast("double")
        return rows.groupBy(org).agg(F.count(inc).alias("n_income"), median.alias("median_income"))
    counts = rows.groupBy(org).agg(F.count(inc).alias("n_income"))
    medians = group_quantiles(rows, [org], "AMT_INCOME_TOTAL", [0.5])
    return counts.join(medians, org, "left").select(org, "n_income", F.col("quantiles")[0].alias("median_income"))


def income_by_organisation_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median income per organisation type over kept applications."""
    return organisation_income(clean_applications(load_applications(spark, data_dir)))


def income_by_organisation_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median income per organisation type (rank error n/accuracy)."""
    return organisation_income(clean_applications(load_applications(spark, data_dir)), approx_accuracy=accuracy)


def with_ratio_features(cleaned: DataFrame, org_income: dict[str, float] | None = None) -> DataFrame:
    """Adds NEW_INC_BY_ORG and the eleven named ratios.

    The organisations' median incomes are those of ``cleaned`` itself unless fitted ones are given.
    """
    if org_income is None:
        med = organisation_income(cleaned).select("ORGANIZATION_TYPE", F.col("median_income").alias("NEW_INC_BY_ORG"))
        joined = cleaned.join(med, on="ORGANIZATION_TYPE", how="left")
    else:
        joined = cleaned.select("*", lookup("ORGANIZATION_TYPE", org_income, "double").alias("NEW_INC_BY_ORG"))
    ratios = []
    for name, (num, den) in RATIOS.items():
        den_col = (1 + col("CNT_CHILDREN")) if den is None else col(den)
        ratios.append(safe_div(col(num), den_col).alias(name))
    return joined.select(*[col(c) for c in cleaned.columns], "NEW_INC_BY_ORG", *ratios)


def application_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation median income and eleven ratios per kept application."""
    df = with_ratio_features(clean_applications(load_applications(spark, data_dir)))
    return df.select("SK_ID_CURR", "NEW_INC_BY_ORG", *RATIOS.keys())


def with_row_statistics(cleaned: DataFrame, mean_std: float | None = None) -> DataFrame:
    """Row-wise statistics over document flags, contact flags and external scores.

    Built in stages (arrays, then means, then central moments) so each array
    aggregate is evaluated once per row instead of being repeated inside the
    next expression. The NULL standard deviations are filled by ``mean_std``, by
    default the mean over all rows, a single scalar fitted in one aggregate.
    """
    base = cleaned.columns
    s1 = cleaned.select("*", present_values(DOC_FLAGS).alias("__doc"), present_values(LIVE_FLAGS).alias("__live"),
                        present_values(EXT_SOURCES).alias("__ext"))
    s2 = s1.select("*", *[arr_mean(F.col(f"__{a}")).alias(f"__{a}_mean") for a in ("doc", "live", "ext")])

    def moment(a, p):
        return F.aggregate(F.col(f"__{a}"), F.lit(0.0), lambda acc, x: acc + F.pow(x - F.col(f"__{a}_mean"), p))

    s3 = s2.select("*", *[moment(a, p).alias(f"__{a}_m{p}") for a in ("doc", "live") for p in (2, 4)],
                   moment("ext", 2).alias("__ext_m2"))

    def kurt(a):
        n = F.size(F.col(f"__{a}")).cast("double")
        m2, m4 = F.col(f"__{a}_m2") / n, F.col(f"__{a}_m4") / n
        g2 = m4 / (m2 * m2) - 3.0
        value = (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6.0)
        return F.when(n < 4, F.lit(None).cast("double")).when(m2 == 0, F.lit(0.0)).otherwise(value)

    ext, n_ext = F.col("__ext"), F.size("__ext")
    stats = s3.select(
        *[col(c) for c in base],
        F.col("__doc_mean").alias("NEW_DOC_IND_AVG"),
        kurt("doc").alias("NEW_DOC_IND_KURT"),
        arr_sum(F.col("__live")).alias("NEW_LIVE_IND_SUM"),
        kurt("live").alias("NEW_LIVE_IND_KURT"),
        F.col("__ext_mean").alias("NEW_EXT_SOURCES_MEAN"),
        arr_prod(ext).alias("NEW_EXT_SOURCES_PROD"),
        F.array_max(ext).alias("NEW_EXT_SOURCES_MAX"),
        F.array_min(ext).alias("NEW_EXT_SOURCES_MIN"),
        F.when(n_ext >= 2, F.sqrt(F.col("__ext_m2") / (n_ext - 1))).alias("__ext_std"),
    )
    if mean_std is None:
        mean_std = stats.agg(F.avg("__ext_std")).first()[0]
    return stats.select(
        *[col(c) for c in stats.columns if c != "__ext_std"],
        F.coalesce(F.col("__ext_std"), F.lit(mean_std).cast("double")).alias("NEW_EXT_SOURCES_STD"),
    )


ROW_STAT_COLUMNS = [
    "NEW_DOC_IND_AVG", "NEW_DOC_IND_KURT", "NEW_LIVE_IND_SUM", "NEW_LIVE_IND_KURT", "NEW_EXT_SOURCES_MEAN",
    "NEW_EXT_SOURCES_PROD", "NEW_EXT_SOURCES_MAX", "NEW_EXT_SOURCES_MIN", "NEW_EXT_SOURCES_STD",
]


def application_row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row statistics of flags and external scores per kept application."""
    df = with_row_statistics(clean_applications(load_applications(spark, data_dir)))
    return df.select("SK_ID_CURR", *ROW_STAT_COLUMNS)


def class_flags():
    """HIGH_CLASS and LOW_CLASS flag expressions."""
    edu, occ = col("NAME_EDUCATION_TYPE"), col("OCCUPATION_TYPE")
    high = flag(edu.isin(HIGH_EDUCATION) & occ.isin(HIGH_OCCUPATIONS)).alias("HIGH_CLASS")
    low = flag(edu.isin(LOW_EDUCATION) & occ.isin(LOW_OCCUPATIONS)).alias("LOW_CLASS")
    return high, low


def application_class_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and low social-class flags per kept application."""
    kept = kept_applications(load_applications(spark, data_dir))
    return kept.select("SK_ID_CURR", *class_flags())


def application_binary_factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and ownership flags coded by first appearance (by SK_ID_CURR)."""
    kept = kept_applications(load_applications(spark, data_dir)).select("SK_ID_CURR", *BINARY_FIELDS)
    return factorize(kept, BINARY_FIELDS, order="SK_ID_CURR").select(
        "SK_ID_CURR", *[col(c).cast("int").alias(c) for c in BINARY_FIELDS]
    )


def application_category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot indicators of every categorical application column."""
    kept = kept_applications(load_applications(spark, data_dir))
    cats = string_columns(kept, exclude=BINARY_FIELDS)
    return one_hot_long(kept, ["SK_ID_CURR"], cats)


@dataclass
class ApplicationState:
    """What application features take from other applications."""

    codes: dict[str, dict[str, int]]
    levels: dict[str, list[str | None]]
    org_income: dict[str, float] | None = None
    mean_ext_std: float | None = None


def fit_application_state(apps: DataFrame, nan_as_category: bool = False) -> ApplicationState:
    """Codes, levels, organisation incomes and the fill value, fitted on the kept applications."""
    cleaned = clean_applications(apps)
    incomes = organisation_income(cleaned).collect()
    ext = present_values(EXT_SOURCES)
    spread = F.when(F.size(ext) >= 2, F.aggregate(
        ext, F.lit(0.0), lambda acc, x: acc + F.pow(x - arr_mean(ext), 2), lambda acc: F.sqrt(acc / (F.size(ext) - 1))))
    return ApplicationState(
        fit_first_appearance(cleaned, BINARY_FIELDS, "SK_ID_CURR"),
        fit_levels(cleaned, string_columns(cleaned, exclude=BINARY_FIELDS), with_null=nan_as_category),
        {row["ORGANIZATION_TYPE"]: row["median_income"] for row in incomes if row["median_income"] is not None},
        cleaned.agg(F.avg(spread)).first()[0] or 0.0,
    )


def application_features(
    apps: DataFrame, nan_as_category: bool = False, state: ApplicationState | None = None
) -> DataFrame:
    """The application feature block, one row per kept application.

    Cleaning, class flags, organisation income and ratios, row statistics,
    factorised two-level fields, one-hot levels of the other string columns
    and the drop of rarely set document flags. With a fitted ``state``, no row
    depends on another, and a string that the fit never saw counts as missing.
    """
    if state is not None:
        apps = known_levels(kept_applications(apps), {**state.codes, **state.levels})
    cleaned = clean_applications(apps)
    if state is None:
        # Codes and levels are taken from the cleaned rows before the wide
        # derived columns exist, so each fitting job plans a short query.
        state = ApplicationState(
            fit_first_appearance(cleaned, BINARY_FIELDS, "SK_ID_CURR"),
            fit_levels(cleaned, string_columns(cleaned, exclude=BINARY_FIELDS), with_null=nan_as_category),
        )
    flagged = cleaned.select("*", *class_flags())
    feats = with_ratio_features(with_row_statistics(flagged, state.mean_ext_std), state.org_income)
    encoded, _ = one_hot(apply_codes(feats, state.codes, BINARY_FIELDS), state.levels)
    return encoded.drop(*DROPPED_DOC_FLAGS)


def credit_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application feature block of the credit feature matrix."""
    return application_features(load_applications(spark, data_dir))


def identity_rows(apps: DataFrame, drop_junk: bool = True) -> DataFrame:
    """Applications with a positive registration age and the identity key, by default only the kept ones."""
    kept = (kept_applications(apps) if drop_junk else apps).select(
        "SK_ID_CURR", "TARGET", "DAYS_BIRTH", "CODE_GENDER", "REGION_POPULATION_RELATIVE",
        (col("DAYS_REGISTRATION") - col("DAYS_BIRTH")).alias("REG_TO_BIR"),
        (col("DAYS_ID_PUBLISH") - col("DAYS_BIRTH")).alias("ID_TO_BIR"),
    )
    return kept.filter(col("REG_TO_BIR") > 0)


def identity_cluster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense cluster number of applications sharing a person's quasi-identifiers."""
    rows = identity_rows(load_applications(spark, data_dir))
    groups = rows.groupBy(*IDENTITY_KEYS).agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= 2)
    numbered = global_index(groups, IDENTITY_KEYS, "cluster")
    return rows.join(numbered, on=IDENTITY_KEYS, how="inner").select("SK_ID_CURR", "cluster", "size")


def with_neighbour_labels(rows: DataFrame) -> DataFrame:
    """prev_TARGET (next row's label) and succ_TARGET (preceding row's label)
    within each identity group ordered by DAYS_BIRTH, SK_ID_CURR.

    Rows are numbered in one distributed order over (key, DAYS_BIRTH, id) and
    neighbours are found by equi-joins on position +/- 1, so a person with a
    huge number of applications does not pile into a single window task.
    """
    order = [*IDENTITY_KEYS, "DAYS_BIRTH", "SK_ID_CURR"]
    indexed = global_index(rows, order, "__pos")
    nb_cols = [F.col(k).alias(f"__n_{k}") for k in IDENTITY_KEYS]
    nxt = indexed.select((F.col("__pos") - 1).alias("__pos"), *nb_cols, F.col("TARGET").alias("__t_next"))
    prv = indexed.select((F.col("__pos") + 1).alias("__pos"), *[F.col(k).alias(f"__p_{k}") for k in IDENTITY_KEYS],
                         F.col("TARGET").alias("__t_prev"))
    joined = indexed.join(nxt, "__pos", "left").join(prv, "__pos", "left")
    same_next = F.lit(True)
    same_prev = F.lit(True)
    for k in IDENTITY_KEYS:
        same_next = same_next & (F.col(k) == F.col(f"__n_{k}"))
        same_prev = same_prev & (F.col(k) == F.col(f"__p_{k}"))
    return joined.select(
        *[col(c) for c in rows.columns],
        F.when(same_next, F.col("__t_next")).cast("double").alias("prev_TARGET"),
        F.when(same_prev, F.col("__t_prev")).cast("double").alias("succ_TARGET"),
    )


def credit_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring applications' labels within each repeat-applicant group."""
    rows = identity_rows(load_applications(spark, data_dir))
    return with_neighbour_labels(rows).select("SK_ID_CURR", "prev_TARGET", "succ_TARGET")


def credit_identity_link_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by the outcome of the person's next and previous application."""
    rows = with_neighbour_labels(identity_rows(load_applications(spark, data_dir), drop_junk=False))
    links = [F.struct(F.lit(c).alias("link"), F.col(c).cast("int").alias("neighbour_target")) for c in ("prev_TARGET", "succ_TARGET")]
    long = rows.select("TARGET", F.inline(F.array(*links))).where("neighbour_target is not null")
    return long.groupBy("link", "neighbour_target").agg(
        F.avg("TARGET").alias("rate"), F.count_if(F.col("TARGET").isNull()).alias("unlabeled"))


def employment_days_regression_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid employment days replaced by a least-squares line on DAYS_BIRTH."""
    kept = kept_applications(load_applications(spark, data_dir)).select("SK_ID_CURR", "DAYS_EMPLOYED", "DAYS_BIRTH")
    y, x = col("DAYS_EMPLOYED").cast("double"), col("DAYS_BIRTH").cast("double")
    valid = y < 0
    fit = kept.agg(
        F.regr_slope(F.when(valid, y), F.when(valid, x)).alias("b"),
        F.regr_intercept(F.when(valid, y), F.when(valid, x)).alias("a"),
    ).first()
    invalid = y >= 0
    fitted = F.lit(fit["a"]).cast("double") + F.lit(fit["b"]).cast("double") * x
    return kept.select(
        "SK_ID_CURR",
        F.when(invalid, fitted).otherwise(y).alias("DAYS_EMPLOYED"),
        F.coalesce(invalid, F.lit(False)).alias("imputed"),
    )


def kfold_assign(df: DataFrame, key: str, k: int = 10, seed: int = 1001) -> DataFrame:
    """Fold of each distinct key from a seeded md5 hash, reproducible anywhere."""
    return df.select(col(key)).distinct().select(col(key), md5_bucket(seed, col(key), k).alias("fold"))


def credit_kfold_assign(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten hash folds (seed 1001) over labelled applications."""
    apps = read_table(spark, data_dir, "applications", ["SK_ID_CURR", "TARGET"]).filter(col("TARGET").isNotNull())
    return kfold_assign(apps, "SK_ID_CURR", k)


def stratified_kfold_assign(df: DataFrame, key: str, label: str, k: int = 10, seed: int = 1001) -> DataFrame:
    """Within each class, rows ordered by the seeded hash are dealt to folds in turn."""
    base = df.select(col(key), col(label).cast("int").alias(label)).distinct()
    base = base.select("*", md5_bucket(seed, col(key)).alias("__h"))
    numbered = global_index(base, ["__h", key], "__pos", partition_by=[label])
    return numbered.select(col(key), col(label), F.pmod(F.col("__pos"), F.lit(k)).cast("int").alias("fold"))


def credit_stratified_kfold_assign(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Class-balanced folds (seed 1001) over labelled applications."""
    apps = read_table(spark, data_dir, "applications", ["SK_ID_CURR", "TARGET"]).filter(col("TARGET").isNotNull())
    return stratified_kfold_assign(apps, "SK_ID_CURR", "TARGET", k)


def ext_source_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each external score against the default label."""
    apps = read_table(spark, data_dir, "applications", ["TARGET", *EXT_SOURCES]).filter(col("TARGET").isNotNull())
    long = apps.select(
        "TARGET",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), col(c).alias("value")) for c in EXT_SOURCES])),
    )
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in EXT_SOURCES])).alias("feature"))
    return exact_auc(long, "value", "TARGET", ["feature"], names)


def application_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every applications column."""
    return column_profile(read_table(spark, data_dir, "applications", nan_to_null=False))


def application_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, unique, top and freq of every string column of applications."""
    return describe_categorical(load_applications(spark, data_dir))


def application_correlation_ranking(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Strongest positive and negative Pearson correlations with the label."""
    apps = load_applications(spark, data_dir).filter(col("TARGET").isNotNull())
    return correlation_ranking(apps, "TARGET", numeric_columns(apps, ["SK_ID_CURR", "TARGET"]), n)
