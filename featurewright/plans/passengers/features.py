"""Passenger feature tables.

Train and test passengers are one table; a NULL ``Survived`` marks a test
passenger. Fitted state (medians, modes, edges, level lists) is a handful of
numbers per group and is computed with one aggregate each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col, flag
from featurewright.functions.text import before_first, first_char, piece_between, regex_group
from featurewright.operators.encoding import bin_right_closed, fit_levels, label_encode, one_hot, recode
from featurewright.operators.profiling import facet_histogram
from featurewright.operators.ranking import dense_index_of_keys, group_quantiles, quantiles
from featurewright.sources.tables import read_table

LABEL = "Survived"
KEY = "PassengerId"

# Title recoding that passes unknown titles through (merged titles).
TITLE_MERGE = {
    "Don": "Mr", "Dona": "Mr", "Major": "Mr", "Capt": "Mr", "Jonkheer": "Mr", "Rev": "Mr", "Col": "Mr", "Sir": "Mr",
    "Dr": "Mr", "Mlle": "Miss", "Ms": "Miss", "the Countess": "Mrs", "Mme": "Mrs", "Lady": "Mrs",
}
# Title recoding to ordinal codes: rare titles to Other, then a fixed code table.
TITLE_GROUP = {
    "Lady": "Other", "Countess": "Other", "Capt": "Other", "Col": "Other", "Don": "Other", "Dr": "Other",
    "Major": "Other", "Rev": "Other", "Sir": "Other", "Jonkheer": "Other", "Dona": "Other",
    "Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs",
}
TITLE_CODES = {"Mr": "1", "Miss": "2", "Mrs": "3", "Master": "4", "Other": "5"}
# Age bands (right-closed) and fare bands of the ordinal feature table.
AGE_EDGES = [0, 6, 12, 18, 25, 35, 60, 100]
FARE_EDGES = [-0.05, 7.854, 10.5, 21.679, 39.688, 512.33]
PORT_CODES = {"S": "0", "C": "1", "Q": "2"}
# Ticket first characters of the high and low survival groups.
HIGH_TICKET = ["1", "2", "P"]
LOW_TICKET = ["A", "W", "3", "7"]
LOW_FARE, HIGH_FARE = 8.662, 26
TITLE_REGEX = r" ([A-Za-z]+)\."


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def title(name="Name"):
    return piece_between(name, ", ", ".")


def regex_title(name="Name"):
    return regex_group(name, TITLE_REGEX)


def title_merged(name="Name"):
    return recode(title(name), TITLE_MERGE)


def title_code(name="Name"):
    grouped = recode(regex_title(name), TITLE_GROUP)
    return F.coalesce(recode(grouped, TITLE_CODES, pass_through=False).cast("int"), F.lit(0))


def passenger_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, surname, regex title, name length and ticket letter."""
    p = load_passengers(spark, data_dir)
    return p.select(
        KEY, title().alias("Title"), before_first("Name", ",").alias("Surname"), regex_title().alias("regex_title"),
        F.char_length("Name").cast("int").alias("Name_Len"), first_char("Ticket").alias("Ticket_Lett"),
    )


def passenger_title_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged title (unknown titles pass through) and ordinal title code."""
    p = load_passengers(spark, data_dir)
    return p.select(KEY, title_merged().alias("title_merged"), title_code().alias("title_code"))


def with_group_median_age(p: DataFrame) -> DataFrame:
    """Fill missing Age by the median age of the same merged title and class."""
    keyed = p.select("*", title_merged().alias("__title"))
    med = group_quantiles(keyed, ["__title", "Pclass"], "Age", [0.5]).select("__title", "Pclass", F.col("quantiles")[0].alias("__med"))
    joined = keyed.join(med, ["__title", "Pclass"], "left")
    return joined.select(
        *[col(c) for c in p.columns if c != "Age"],
        F.coalesce(col("Age"), F.col("__med")).alias("Age"),
        (col("Age").isNull() & F.col("__med").isNotNull()).alias("imputed"),
    )


def passenger_age_group_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages filled from (merged title, class) medians, plus the child flag."""
    p = with_group_median_age(load_passengers(spark, data_dir))
    return p.select(KEY, "Age", "imputed", flag(col("Age") <= 12).alias("IsChild"))


def train_mode(p: DataFrame, c: str):
    """Most frequent non-null value among train rows, smallest on ties."""
    row = (p.filter(col(LABEL).isNotNull() & col(c).isNotNull()).groupBy(c).count()
           .agg(F.min_by(col(c), F.struct((-F.col("count")).alias("n"), col(c).alias("v")))).first())
    return row[0]


def passenger_embarked_fare_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port filled by the train mode, fare by the global median, fare flags."""
    p = load_passengers(spark, data_dir)
    mode = train_mode(p, "Embarked")
    median_fare = quantiles(p, "Fare", [0.5])[0]
    fare = F.coalesce(col("Fare"), F.lit(median_fare).cast("double"))
    return p.select(
        KEY, F.coalesce(col("Embarked"), F.lit(mode)).alias("Embarked"), fare.alias("Fare"),
        flag(fare <= LOW_FARE).alias("Low_Fare"), flag(fare >= HIGH_FARE).alias("High_Fare"),
    )


FIFTHS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def quantile_bin(x, edges):
    """pandas-style quantile bin: right-closed on merged edges, minimum in bin 0."""
    uniq = sorted(set(edges) - {None})
    if not uniq:
        return F.lit(None).cast("int")
    arr = F.array(*[F.lit(float(e)) for e in uniq])
    return F.when(x.isNotNull(), F.greatest(F.lit(0), F.size(F.filter(arr, lambda e: e < x)) - 1)).cast("int")


def passenger_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed age bands, five equal-width age bins and five name-length quantile bins."""
    p = load_passengers(spark, data_dir)
    stats = p.agg(F.min("Age").alias("m"), F.max("Age").alias("M")).first()
    name_edges = quantiles(p, F.char_length("Name"), FIFTHS)
    m, M = stats["m"], stats["M"]
    if m is None or m == M:
        width_bin = F.lit(None).cast("int")
    else:
        edges = [m + i * (M - m) / 5 for i in range(5)] + [M]
        width_bin = bin_right_closed("Age", edges, include_lowest=True)
    return p.select(
        KEY, bin_right_closed("Age", AGE_EDGES).alias("age_band"), width_bin.alias("age_width_bin"),
        quantile_bin(F.char_length("Name"), name_edges).alias("name_len_bin"),
    )


def passenger_fare_quintiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Fare bands from approximate train quintiles (rank error n / accuracy)."""
    p = load_passengers(spark, data_dir)
    cuts = p.filter(col(LABEL).isNotNull()).agg(
        F.percentile_approx("Fare", [0.2, 0.4, 0.6, 0.8], accuracy)).first()[0] or []
    arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    band = F.when(col("Fare").isNotNull(), F.size(F.filter(arr, lambda c: c < col("Fare")))).cast("int")
    return p.select(KEY, band.alias("fare_band"))


def label_encode_distributed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sorted-order codes for columns whose level count grows with the data
    (ticket numbers): levels are ranked by a distributed index and joined back."""
    out = df
    for c in columns:
        codes = dense_index_of_keys(out.filter(col(c).isNotNull()), [c], "__code")
        out = out.join(codes, c, "left").select(
            *[F.col("__code").cast("int").alias(f) if f == c else col(f) for f in out.columns])
    return out


def passenger_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex, port and ticket coded by binary sort order of their values."""
    p = load_passengers(spark, data_dir).select(KEY, "Sex", "Embarked", "Ticket")
    return label_encode_distributed(p, ["Sex", "Embarked", "Ticket"])


def family_flags(p: DataFrame) -> DataFrame:
    """Family-outcome flags by surname and the family, ticket and cabin flags."""
    surname = before_first("Name", ",")
    fam = col("SibSp") + col("Parch")
    base = p.select("*", surname.alias("__surname"))
    dead = (base.filter((col("Sex") == "female") & (col("Age") >= 12) & (col(LABEL) == 0) & (fam > 0))
            .select(F.col("__surname"), F.lit(True).alias("__dead")).distinct())
    alive = (base.filter((col("Sex") == "male") & (col("Age") >= 12) & (col(LABEL) == 1) & (fam > 0))
             .select(F.col("__surname"), F.lit(True).alias("__alive")).distinct())
    joined = base.join(dead, "__surname", "left").join(alive, "__surname", "left")
    lett = first_char("Ticket")
    return joined.select(
        *[col(c) for c in p.columns],
        F.when(F.col("__dead"), 0).otherwise(1).alias("Dead_female_family"),
        F.when(F.col("__alive"), 0).otherwise(1).alias("Survive_male_family"),
        F.when(fam == 0, "Alone").when(fam <= 3, "Small").otherwise("Big").alias("FamilySize"),
        flag(lett.isin(HIGH_TICKET)).alias("High_Survival_Ticket"),
        flag(lett.isin(LOW_TICKET)).alias("Low_Survival_Ticket"),
        col("Cabin").isNotNull().cast("int").alias("Cabin_isNull"),
    )


def passenger_family_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule flags per passenger from surname, family size, ticket and cabin."""
    f = family_flags(load_passengers(spark, data_dir))
    return f.select(KEY, "Dead_female_family", "Survive_male_family", "FamilySize", "High_Survival_Ticket",
                    "Low_Survival_Ticket", "Cabin_isNull")


def passenger_survival_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-by-outcome counts and survival rate by title."""
    p = load_passengers(spark, data_dir)
    s = col(LABEL)
    died, survived = F.count_if(s == 0).cast("long"), F.count_if(s == 1).cast("long")
    cross = p.filter(s.isNotNull()).groupBy("Pclass").agg(died.alias("died"), survived.alias("survived")).select(
        F.lit("crosstab").alias("part"), col("Pclass").cast("string").alias("key"), "died", "survived",
        F.lit(None).cast("double").alias("rate"), F.lit(None).cast("long").alias("unlabeled"))
    titles = p.groupBy(regex_title().alias("key")).agg(
        died.alias("died"), survived.alias("survived"), F.avg(s.cast("double")).alias("rate"),
        F.count_if(s.isNull()).cast("long").alias("unlabeled"))
    return cross.unionByName(titles.select(F.lit("title").alias("part"), "key", "died", "survived", "rate", "unlabeled"))


def passenger_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin age histograms per survival outcome."""
    p = load_passengers(spark, data_dir).filter(col(LABEL).isNotNull() & col("Age").isNotNull())
    return facet_histogram(p, LABEL, "Age", 20)


def passenger_facet_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate with a normal 95% interval by port, class and sex."""
    p = load_passengers(spark, data_dir).filter(col(LABEL).isNotNull())
    s = col(LABEL).cast("double")
    agg = p.groupBy("Embarked", "Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("n"), F.avg(s).alias("rate"), F.stddev_samp(s).alias("sd"))
    half = 1.96 * F.col("sd") / F.sqrt(F.col("n"))
    return agg.select("Embarked", "Pclass", "Sex", "n", "rate", "sd",
                      (F.col("rate") - half).alias("low"), (F.col("rate") + half).alias("high"))


ORDINAL_FEATURES = ["Pclass", "Title", "Sex", "Age", "isAlone", "Embarked", "Fare"]


def ordinal_features(p: DataFrame) -> DataFrame:
    """Ordinal table: coded title, sex and port, banded ages and fares, alone flag.

    Train and test are imputed separately: the missing age is the integer part
    of the median of the same split, sex and class; the missing fare the
    median of its split; the missing port the train mode.
    """
    split = F.when(col(LABEL).isNotNull(), "train").otherwise("test")
    base = p.select("*", split.alias("__split"))
    median = F.col("quantiles")[0]
    age_keys = ["__split", "Sex", "Pclass"]
    age_med = group_quantiles(base, age_keys, "Age", [0.5]).select(*age_keys, median.alias("__age_med"))
    fare_med = group_quantiles(base, ["__split"], "Fare", [0.5]).select("__split", median.alias("__fare_med"))
    mode = train_mode(p, "Embarked")
    j = base.join(age_med, ["__split", "Sex", "Pclass"], "left").join(fare_med, "__split", "left")
    age = F.coalesce(col("Age"), F.floor(F.col("__age_med")).cast("double"))
    fare = F.coalesce(col("Fare"), F.col("__fare_med"))
    port = F.coalesce(col("Embarked"), F.lit(mode))
    return j.select(
        KEY, col(LABEL).cast("int").alias(LABEL), "Pclass", title_code().alias("Title"),
        F.when(col("Sex") == "female", 1).when(col("Sex") == "male", 0).cast("int").alias("Sex"),
        bin_right_closed(age, AGE_EDGES).alias("Age"),
        flag((col("SibSp") == 0) & (col("Parch") == 0)).alias("isAlone"),
        recode(port, PORT_CODES, pass_through=False).cast("int").alias("Embarked"),
        bin_right_closed(fare, FARE_EDGES).alias("Fare"),
    )


def passenger_ordinal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal passenger feature table."""
    return ordinal_features(load_passengers(spark, data_dir))


def flag_features(p: DataFrame) -> DataFrame:
    """Flag table: title dummies, name-length quintile, family-outcome flags,
    child flag, family band, ticket, cabin, class, sex and fare flags, all
    label-encoded (codes by sorted value)."""
    aged = with_group_median_age(p)
    fam = family_flags(aged)
    q = quantiles(p, F.char_length("Name"), FIFTHS)
    median_fare = quantiles(p, "Fare", [0.5])[0]
    fare = F.coalesce(col("Fare"), F.lit(median_fare).cast("double"))
    base = fam.select(
        KEY, col(LABEL).cast("int").alias(LABEL), title_merged().alias("Title"),
        quantile_bin(F.char_length("Name"), q).alias("Name_Len"),
        "Dead_female_family", "Survive_male_family", flag(col("Age") <= 12).alias("IsChild"), "FamilySize",
        "High_Survival_Ticket", "Low_Survival_Ticket", "Cabin_isNull",
        col("Pclass").cast("string").alias("Pclass"), "Sex",
        flag(fare <= LOW_FARE).alias("Low_Fare"), flag(fare >= HIGH_FARE).alias("High_Fare"),
    )
    levels = fit_levels(base, ["Title", "FamilySize", "Pclass", "Sex"])
    wide, _ = one_hot(base, levels)
    features = [c for c in wide.columns if c not in (KEY, LABEL)]
    return label_encode(wide, features)


def passenger_flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encoded flag feature table per passenger."""
    return flag_features(load_passengers(spark, data_dir))
