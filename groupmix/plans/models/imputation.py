"""Imputation of a practice's supplier from the other practices in its network and area."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.plans.members import MAIN_SUPPLIERS, read_member_suppliers
from groupmix.plans.models.logistic import LogisticModel, fit_logistic
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store

N_FOLDS = 3

_PEER_GROUPS = ("pcn_code", "sub_icb")

# Fallback when no model can be fitted: predict from the network's log odds alone.
_DEFAULT_MODEL = LogisticModel(0.0, (1.0, 0.0))


def impute_missing_supplier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each practice's most likely main supplier, to impute the report's unknown values.

    Writes ``predictions`` and their ``accuracy`` on held-out practices.
    """
    scored = predict_suppliers(read_member_suppliers(spark, data_dir))
    with Store(spark, output_dir).new_version() as version:
        predictions = version.write("predictions", scored)
        accuracy = predictions.selectExpr(
            "count(known_supplier) AS n_held_out",
            "avg(int(predicted = known_supplier)) AS accuracy",
        )
        version.write("accuracy", accuracy)
    return predictions


def predict_suppliers(practices: DataFrame) -> DataFrame:
    """Predict ``p_emis`` for each member from the odds of EMIS among its network and area peers.

    All predictions are out-of-fold. To prevent target leakage, each fold is scored by a model
    trained without that fold's suppliers, either as labels or within features.
    """
    practices_with_fold = practices.filter("practice_code IS NOT NULL").selectExpr(
        "practice_code",
        *_PEER_GROUPS,
        f"IF(supplier IN {MAIN_SUPPLIERS}, supplier, NULL) AS known_supplier",
        f"pmod(xxhash64(practice_code), {N_FOLDS}) AS fold",
    )
    features_df = stage(_with_peer_counts(stage(practices_with_fold)))
    folds = list(range(N_FOLDS))

    def fit_excluding_fold(fold: int) -> LogisticModel:
        feature_exprs = _log_odds_sql([other for other in folds if other != fold])
        train_df = features_df.filter(f"fold != {fold}")
        return (
            fit_logistic(train_df, "known_supplier = 'EMIS'", feature_exprs)
            or _DEFAULT_MODEL
        )

    models = run_concurrently(
        features_df.sparkSession, *[partial(fit_excluding_fold, fold) for fold in folds]
    )
    when_clauses = (
        f"WHEN {fold} THEN {models[fold].probability(_log_odds_sql(folds))}"
        for fold in folds
    )
    return features_df.selectExpr(
        "practice_code",
        "known_supplier",
        f"CASE fold {' '.join(when_clauses)} END AS p_emis",
        "IF(p_emis >= 0.5, 'EMIS', 'TPP') AS predicted",
    )


def _with_peer_counts(practices: DataFrame) -> DataFrame:
    """Add ``<group>_<supplier>_<fold>`` columns counting group practices by supplier and fold."""
    result = practices
    for group in _PEER_GROUPS:
        count_exprs = [
            f"count_if(known_supplier = '{supplier}' AND fold = {fold}) AS {group}_{supplier}_{fold}"
            for supplier in MAIN_SUPPLIERS
            for fold in range(N_FOLDS)
        ]
        result = skew_join(
            result, aggregate(practices, [group], *count_exprs), [group], "left"
        )
    return result


def _log_odds_sql(folds: list[int]) -> list[str]:
    """Return SQL for each peer group's smoothed leave-one-out log odds of EMIS within ``folds``."""

    def peer_count_sql(group: str, supplier: str) -> str:
        total_sql = " + ".join(f"{group}_{supplier}_{fold}" for fold in folds)
        return (
            f"(coalesce({total_sql} - int(known_supplier <=> '{supplier}'), 0) + 0.5D)"
        )

    return [
        f"ln({peer_count_sql(group, 'EMIS')} / {peer_count_sql(group, 'TPP')})"
        for group in _PEER_GROUPS
    ]
