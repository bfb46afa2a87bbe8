"""Tests that the ML models are competitive with simple baselines and free of target leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from groupmix.plain_sql import load_sql
from groupmix.plans.models.imputation import impute_missing_supplier, predict_suppliers
from groupmix.plans.models.segments import cluster_pcn_profiles, segment_networks
from groupmix.plans.models.switching import predict_switches, supplier_switch_risk
from groupmix.sources.store import Store
from tests.support.tables import assert_same_rows, to_tuples

PRACTICE_SCHEMA = "practice_code string, pcn_code string, sub_icb string, supplier string, src_order int"


def test_imputation_accuracy_is_comparable_to_majority_vote(spark, tables, tmp_path):
    members = tables.sql(f"""
        SELECT practice_code, if(supplier IN ('EMIS', 'TPP'), supplier, NULL), pcn_code
        FROM ({load_sql("member_suppliers")}) WHERE practice_code IS NOT NULL""")
    predictions = impute_missing_supplier(spark, tables.dir, tmp_path).collect()
    assert_same_rows(
        [row[:2] for row in predictions], [row[:2] for row in to_tuples(members)]
    )
    for row in predictions:
        assert 0 <= row.p_emis <= 1 and row.predicted == (
            "EMIS" if row.p_emis >= 0.5 else "TPP"
        )

    labelled = [
        (network, supplier) for _, supplier, network in to_tuples(members) if supplier
    ]
    n_correct = sum(row.predicted == row.known_supplier for row in predictions)
    accuracy_df = Store(spark, tmp_path).current().read("accuracy")
    assert_same_rows(
        accuracy_df, [(len(labelled), n_correct / len(labelled) if labelled else None)]
    )
    if len(labelled) >= 1000:
        assert n_correct >= _count_correct_majority_votes(labelled) - 0.03 * len(
            labelled
        )


def test_practice_label_does_not_leak_into_its_own_prediction(spark):
    others = [
        (f"P{n}", f"N{n % 9}", "A", "EMIS" if n % 9 < n % 7 else "TPP", n)
        for n in range(90)
    ]
    probabilities = set()
    for label in ("EMIS", "TPP"):
        practices_df = spark.createDataFrame(
            [*others, ("me", "N3", "A", label, 90)], PRACTICE_SCHEMA
        )
        probabilities.add(
            predict_suppliers(practices_df).where("practice_code = 'me'").first().p_emis
        )
    assert len(probabilities) == 1


def test_switch_risk_auc_is_comparable_to_baseline(spark, tables, tmp_path):
    expected = tables.sql("""
        WITH latest AS (
            SELECT *, greatest(year(extract_date), 2023) AS era FROM supplier_records
            WHERE practice_code || supplier_name || extract_date IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY practice_code, era ORDER BY extract_date DESC, src_order DESC) = 1)
        SELECT a.practice_code, a.supplier_name AS supplier, a.pcn_code,
               a.supplier_name != b.supplier_name AS switched
        FROM latest a LEFT JOIN latest b ON a.practice_code = b.practice_code AND b.era = 2024
        WHERE a.era = 2023""")
    result_df = supplier_switch_risk(spark, tables.dir, tmp_path)
    assert_same_rows(result_df.drop("risk"), expected)

    risks_pdf = result_df.toPandas()
    assert risks_pdf.risk.between(0, 1).all()
    n_same_supplier, pcn_size = (
        risks_pdf.groupby(keys, dropna=False).risk.transform("size")
        for keys in (["pcn_code", "supplier"], ["pcn_code"])
    )
    labelled_pdf = risks_pdf.assign(
        baseline=(pcn_size - n_same_supplier) / pcn_size
    ).dropna(subset="switched")
    switched = labelled_pdf.switched.astype(bool)
    if min(switched.sum(), (~switched).sum()) >= 50:
        model_auc, baseline_auc = (
            _roc_auc(labelled_pdf[name], switched) for name in ("risk", "baseline")
        )
        assert model_auc >= baseline_auc - 0.05
        scores_df = (
            Store(spark, tmp_path)
            .current()
            .read("scores")["predictor", "area_under_roc"]
        )
        assert_same_rows(scores_df, [("model", model_auc), ("baseline", baseline_auc)])


def test_records_after_cutoff_do_not_affect_switch_risk(spark, tables):
    records_df = tables.frame(spark, "supplier_records")
    full_risk_df, pre_cutoff_risk_df = (
        predict_switches(df).select("practice_code", "risk")
        for df in (records_df, records_df.where("extract_date < '2024-01-01'"))
    )
    assert_same_rows(full_risk_df, pre_cutoff_risk_df)


def test_segment_inertia_is_comparable_to_best_of_ten_k_means_runs(
    spark, tables, tmp_path
):
    expected = tables.sql(f"""
        SELECT pcn_code, count(*) AS n_practices, avg((supplier = 'EMIS')::INT) AS emis_share,
               avg((supplier = 'TPP')::INT) AS tpp_share
        FROM ({load_sql("counted_members")}) GROUP BY ALL""")
    result_df = cluster_pcn_profiles(spark, tables.dir, tmp_path)
    assert_same_rows(result_df.drop("segment"), expected)
    rows = result_df.collect()
    sizes_df = (
        Store(spark, tmp_path).current().read("segments").select("segment", "n_pcns")
    )
    assert_same_rows(sizes_df, Counter(row.segment for row in rows).items())

    points = np.array(
        [(r.emis_share, r.tpp_share, np.log10(r.n_practices)) for r in rows]
    )
    labels = np.array([row.segment for row in rows])
    if len(np.unique(points, axis=0)) >= 5:
        assert set(labels) == set(range(5))
        best_inertia = min(
            _within_cluster_sum_of_squares(points, _k_means(points, seed))
            for seed in range(10)
        )
        assert (
            _within_cluster_sum_of_squares(points, labels) <= 1.5 * best_inertia + 1e-12
        )


@pytest.mark.parametrize("n_profiles", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_one_segment_each(spark, n_profiles):
    rows = [
        (None, f"N{size}-{copy}", None, "TPP", 0)
        for size in range(1, n_profiles + 1)
        for copy in range(200 if size == 1 else 1)
        for _ in range(size)
    ]
    segments_df = segment_networks(spark.createDataFrame(rows, PRACTICE_SCHEMA))
    assignments = segments_df.select("n_practices", "segment").distinct().collect()
    assert sorted(row.segment for row in assignments) == list(range(n_profiles))


def _count_correct_majority_votes(labelled: list[tuple]) -> int:
    """Count the suppliers predicted correctly by a leave-one-out majority vote per network."""
    counts, n_correct = Counter(labelled), 0
    for network, label in labelled:
        n_emis, n_tpp = (
            counts[network, name] - (label == name) for name in ("EMIS", "TPP")
        )
        n_correct += label == ("EMIS" if network is None or n_emis >= n_tpp else "TPP")
    return n_correct


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return float(
        (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    )


def _within_cluster_sum_of_squares(points, labels) -> float:
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def _k_means(points, seed):
    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < 5:
        min_sq_distances = squared_distances(centroids).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(100):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [points[labels == k].mean(axis=0) for k in set(labels)]
    return labels
