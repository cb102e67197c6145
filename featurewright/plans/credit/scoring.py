"""The default model in production: fitted once, stored with its feature state, applied to later applicants."""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col, md5_bucket
from featurewright.operators.models import assemble, balanced_weights, positive_probability
from featurewright.plans.credit.matrix import KEY, LABEL, FeatureState, feature_matrix, fit_feature_state, load_credit_tables
from featurewright.plans.credit.models import SEED, few_partitions, gbt_model
from featurewright.session import materialize, new_run_dir
from featurewright.sources.csv import read_csv, write_csv


def only_applicants(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The credit tables with the rows of the given applicants only.

    Monthly bureau balances have no applicant; they follow their credit.
    """
    ids = ids.select(KEY).distinct()
    own = {name: df.join(ids, KEY, "left_semi") for name, df in tables.items() if KEY in df.columns}
    balance = tables["bureau_balance"].join(own["bureau"].select("SK_ID_BUREAU").distinct(), "SK_ID_BUREAU", "left_semi")
    return own | {"bureau_balance": balance}


def fit_and_save(tables: dict[str, DataFrame], folder: str, rounds: int = 60) -> None:
    """Fit boosted trees on the labelled applicants; save the model and its feature state below ``folder``.

    Boosting takes ``rounds`` at most; one hash fold in ten decides when it stops.
    """
    spark = tables["applications"].sparkSession
    state = fit_feature_state(tables)
    matrix = feature_matrix(tables, state=state).where(col(LABEL).isNotNull())
    features = [c for c in matrix.columns if c not in (KEY, LABEL)]
    label, stop = col(LABEL).cast("double").alias("label"), (md5_bucket(SEED, col(KEY), 10) == 1).alias("is_valid")
    rows = assemble(matrix.select(label, stop, *[col(c) for c in features]), features, ["label", "is_valid"])
    rows = few_partitions(materialize(balanced_weights(rows, "label")))
    model = gbt_model(rounds).setWeightCol("weight").fit(rows)
    model.write().save(f"{folder}/model")
    stored = json.dumps({"features": features, "state": state.to_json()})
    spark.range(1).select(F.lit(stored).alias("value")).write.text(f"{folder}/state")


def score_from_storage(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """``SK_ID_CURR, TARGET``: each applicant's probability of difficulties under the saved model.

    Nothing is fitted, so a score depends on the applicant's own rows alone, and not on a
    label. A string that the fit never saw counts as missing.
    """
    stored = json.loads(tables["applications"].sparkSession.read.text(f"{folder}/state", wholetext=True).first()[0])
    matrix = feature_matrix(tables, state=FeatureState.from_json(stored["state"]))
    model = GBTClassificationModel.load(f"{folder}/model")
    scored = model.transform(assemble(matrix, stored["features"], [KEY]))
    return scored.select(KEY, positive_probability(scored).alias(LABEL))


def credit_new_applicant_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on nine tenths of the labelled applicants, then score all others in a session of its own.

    The scores are written as a headered CSV file and read from there.
    """
    folder = new_run_dir(spark, "credit_new_applicant_scoring")
    known = col(LABEL).isNotNull() & (md5_bucket(SEED, col(KEY), 10) != 0)
    tables = load_credit_tables(spark, data_dir)
    fit_and_save(only_applicants(tables, tables["applications"].where(known)), folder)
    later = load_credit_tables(spark.newSession(), data_dir)
    new = only_applicants(later, later["applications"].where(~F.coalesce(known, F.lit(False))))
    write_csv(score_from_storage(new, folder), f"{folder}/scores")
    return read_csv(spark, f"{folder}/scores", f"{KEY} bigint, {LABEL} double")
