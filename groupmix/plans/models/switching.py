"""Churn model that predicts which practices will switch supplier."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.joins import skew_join, with_global_aggregates
from groupmix.operators.keyed import aggregate
from groupmix.operators.ordered import with_running_aggregates
from groupmix.plans.history.monthly import filter_complete_records
from groupmix.plans.models.logistic import fit_logistic
from groupmix.sources.staging import stage, stage_all
from groupmix.sources.store import Store
from groupmix.sources.tables import read_table

CUT_OFF = date(2024, 1, 1)

# The training window ends at the cut-off, and the prediction horizon starts there.
TRAINING_MONTHS = 6
HORIZON_MONTHS = 12

_FEATURES = ("rival_share", "ln(market_share)", "int(has_changed)")


def supplier_switch_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Predict which practices will switch supplier within a year, and backtest the predictions.

    Writes ``risks``, and ``scores`` with the ROC AUC of the model and of a baseline. The baseline
    is the share of the practice's network that uses another supplier.
    """
    predictions = predict_switches(
        read_table(spark, data_dir, "supplier_records"), cut_off
    )
    with Store(spark, output_dir).new_version() as version:
        risks = version.write("risks", predictions)
        unpivot_sql = (
            "stack(2, 'model', risk, 'baseline', rival_share) AS (predictor, score)"
        )
        version.write(
            "scores",
            area_under_roc(risks.selectExpr(unpivot_sql, "switched AS outcome")),
        )
    return risks.drop("rival_share")


def predict_switches(records: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """Return each practice's ``risk`` at the cut-off and its ``switched`` label, where known.

    Records dated on or after the cut-off are used only for ``switched``. If no model can be
    fitted, the risk falls back to the ``rival_share`` baseline.
    """
    cut_off_sql = f"DATE '{cut_off.isoformat()}'"
    training_start_sql = f"add_months({cut_off_sql}, -{TRAINING_MONTHS})"
    horizon_end_sql = f"add_months({cut_off_sql}, {HORIZON_MONTHS})"
    # Only the latest record per practice, supplier and network is needed from each of the three
    # periods (history, training window, horizon).
    period_sql = f"int(extract_date >= {training_start_sql}) + int(extract_date >= {cut_off_sql}) AS era"
    latest_per_period = aggregate(
        filter_complete_records(records)
        .filter(f"extract_date < {horizon_end_sql}")
        .selectExpr("*", period_sql),
        ["practice_code", "era", "supplier", "pcn_code"],
        "max(struct(extract_date, src_order)) AS latest",
    )
    states = stage(
        aggregate(
            latest_per_period,
            ["practice_code"],
            f"{_state_sql(1)} AS past",
            f"{_state_sql(2)} AS present",
        )
    )
    train_df, test_df = stage_all(
        *[_with_features(states, state_col) for state_col in ("past", "present")]
    )
    model = fit_logistic(train_df, "switched", _FEATURES)
    risk_sql = "rival_share"
    if model:
        risk_sql = f"1 - pow(1 - {model.probability(_FEATURES)}, {HORIZON_MONTHS / TRAINING_MONTHS})"
    return test_df.selectExpr(
        "practice_code",
        "supplier",
        "pcn_code",
        "switched",
        f"{risk_sql} AS risk",
        "rival_share",
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``score`` against the boolean ``outcome`` for each ``predictor``."""
    outcome_counts = aggregate(
        predictions.dropna(),
        ["predictor", "score"],
        "count_if(outcome) AS n_true",
        "count_if(NOT outcome) AS n_false",
    )
    cumulative_counts = with_running_aggregates(
        outcome_counts, ["predictor"], ["score"], sums={"false_so_far": "n_false"}
    )
    u_statistic_sql = "sum(n_true * (false_so_far - n_false / 2))"
    return aggregate(
        cumulative_counts,
        ["predictor"],
        "sum(n_true) AS n_switched",
        "sum(n_false) AS n_stayed",
        f"try_divide({u_statistic_sql}, double(sum(n_true)) * sum(n_false)) AS area_under_roc",
    )


def _state_sql(period: int) -> str:
    """Return SQL for a practice's last state before ``period`` and whether it switched by its end."""
    before_filter = f"FILTER (WHERE era < {period})"
    during_filter = f"FILTER (WHERE era = {period})"
    return f"""struct(
        max_by(supplier, latest) {before_filter} AS supplier,
        max_by(pcn_code, latest) {before_filter} AS pcn_code,
        min(supplier) {before_filter} != max(supplier) {before_filter} AS has_changed,
        max_by(supplier, latest) {during_filter} != max_by(supplier, latest) {before_filter} AS switched)"""


def _with_features(states: DataFrame, state_col: str) -> DataFrame:
    practices = states.select("practice_code", f"{state_col}.*").filter(
        "supplier IS NOT NULL"
    )
    # The struct makes the join key null-safe, so practices without a network form one group.
    practices = practices.selectExpr("*", "struct(pcn_code) AS network")
    keys_by_count_col = {
        "n_network": ["network"],
        "n_alike": ["network", "supplier"],
        "n_users": ["supplier"],
    }
    result = with_global_aggregates(practices, n_all="count(*)")
    for count_col, keys in keys_by_count_col.items():
        result = skew_join(
            result, aggregate(practices, keys, f"count(*) AS {count_col}"), keys
        )
    return result.selectExpr(
        *practices.columns,
        "(n_network - n_alike) / n_network AS rival_share",
        "n_users / n_all AS market_share",
    ).drop("network")
