"""Tests for model accuracy on held-out data, target leakage, and edge-case handling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from costward.models.anomalies import billing_anomaly_scores, score_anomalies
from costward.models.expected_payment import expected_payment_model, score_payments
from costward.models.imputation import (
    ESTIMATES,
    chronic_pct_imputation,
    estimate_percentages,
)
from costward.models.outlier_forecast import next_year_outlier_model
from costward.models.segments import (
    _compact_blocks,
    _pack_blocks,
    _run_kmeans,
    provider_segments,
    with_segments,
)
from costward.schema import (
    ALLOWED,
    BENEFICIARIES,
    CHARGED,
    CONDITIONS,
    NPI,
    PAYMENT,
    PERCENTAGES,
    SERVICES,
    SPECIALTY,
    YEAR,
)
from costward.sources.dataset import read_providers, read_table
from tests import awkward
from tests.builders import column, make_df, make_provider, write_dataset


@pytest.fixture(scope="module")
def providers(spark, medium_dataset):
    return read_providers(spark, medium_dataset)


@pytest.fixture(scope="module")
def latest_amounts_tripled(spark, medium_dataset, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tripled")
    raw_df = read_table(spark, medium_dataset, "provider_raw")
    factor = F.when(F.col(YEAR) == max(column(raw_df, YEAR)), 3).otherwise(1)
    scaled_df = raw_df.withColumns(
        {name: F.col(name) * factor for name in (PAYMENT, ALLOWED, CHARGED)}
    )
    scaled_df.write.parquet(f"{data_dir}/provider_raw.parquet")
    return str(data_dir)


def test_expected_payments_beat_specialty_medians_without_target_leakage(
    spark, medium_dataset, providers, latest_amounts_tripled
):
    scored_pdf = expected_payment_model(spark, medium_dataset).toPandas()
    paid_pdf = providers.where(F.col(PAYMENT) > 0).toPandas()
    train_pdf = paid_pdf[paid_pdf[YEAR] < paid_pdf[YEAR].max()]
    medians = scored_pdf[SPECIALTY].map(train_pdf.groupby(SPECIALTY)[PAYMENT].median())
    baseline_error = (
        np.log(scored_pdf[PAYMENT] / medians.fillna(train_pdf[PAYMENT].median()))
        .abs()
        .mean()
    )
    assert len(scored_pdf) == len(paid_pdf) - len(train_pdf)
    assert np.log(scored_pdf["payment_ratio"]).abs().mean() < 0.45 * baseline_error

    rescored_df = expected_payment_model(spark, latest_amounts_tripled)
    assert column(rescored_df, "expected_payment") == pytest.approx(
        sorted(scored_pdf["expected_payment"])
    )


def test_expected_payments_are_positive_and_finite_for_edge_cases(
    spark, awkward_dataset
):
    predictions = expected_payment_model(spark, awkward_dataset).toPandas()[
        "expected_payment"
    ]
    assert len(predictions) > 0 and (np.isfinite(predictions) & (predictions > 0)).all()


def test_unseen_specialty_is_scored_unless_training_set_is_empty(spark):
    train_df = make_df(spark, [make_provider(payment=500.0)])
    unseen_df = make_df(
        spark, [make_provider(specialty="New", services=None, beneficiaries=None)]
    )
    assert column(
        score_payments(train_df, unseen_df), "expected_payment"
    ) == pytest.approx([500.0])
    assert column(score_payments(train_df.limit(0), unseen_df), "expected_payment") == [
        None
    ]


def test_imputation_beats_mean_baseline_on_held_out_rows(providers):
    is_held_out = F.pmod(F.xxhash64(NPI), F.lit(4)) == 0
    estimates = estimate_percentages(
        providers.where(~is_held_out), providers.where(is_held_out)
    )
    estimates = estimates.toPandas()
    for name, pct_col in CONDITIONS.items():
        valid_pdf = estimates[estimates[pct_col].between(0, 100)]
        baseline_error = (valid_pdf[pct_col] - valid_pdf[pct_col].mean()).abs().mean()
        assert (
            valid_pdf[pct_col] - valid_pdf[f"{name}_estimate"]
        ).abs().mean() < 0.75 * baseline_error


def test_imputation_ignores_target_column_and_provider_identity(spark, providers):
    rows = [
        make_provider(npi=1, diabetes=5.0),
        make_provider(npi=2, name="Other", diabetes=70.0),
    ]
    estimates_df = estimate_percentages(
        providers, make_df(spark, [*rows, make_provider(diabetes=None)])
    )
    assert len(set(column(estimates_df, "diabetes_estimate"))) == 1


def test_imputed_percentages_are_in_range_for_edge_cases(spark, awkward_dataset):
    imputed_pdf = chronic_pct_imputation(spark, awkward_dataset).toPandas()
    assert len(imputed_pdf) == len(awkward.providers())
    assert all(imputed_pdf[name].between(0, 100).all() for name in ESTIMATES)
    assert all(imputed_pdf[name].dropna().between(0, 100).all() for name in PERCENTAGES)


def test_estimate_is_null_without_valid_observations(spark):
    df = make_df(spark, [make_provider(ckd=None), make_provider(ckd=150.0)])
    row = estimate_percentages(df, df).first()
    assert (row.ckd_estimate, row.diabetes_estimate) == (None, 25.0)


def test_forecast_meets_auc_and_brier_thresholds_without_target_leakage(
    spark, medium_dataset, latest_amounts_tripled
):
    forecast_pdf = (
        next_year_outlier_model(spark, medium_dataset).orderBy(NPI).toPandas()
    )
    labelled_pdf = forecast_pdf.dropna(subset="was_outlier")
    y_true = labelled_pdf["was_outlier"].to_numpy(bool)
    y_prob = labelled_pdf["probability"].to_numpy()
    roc_auc = (np.sign(y_prob[y_true, None] - y_prob[~y_true]).mean() + 1) / 2
    assert roc_auc > 0.97
    assert ((y_prob - y_true) ** 2).mean() < 0.6 * y_true.var()

    rescored_pdf = (
        next_year_outlier_model(spark, latest_amounts_tripled).orderBy(NPI).toPandas()
    )
    assert list(rescored_pdf["probability"]) == pytest.approx(
        list(forecast_pdf["probability"]), abs=1e-9
    )


def test_forecast_works_without_training_labels(spark, tmp_path):
    rows = [
        make_provider(npi=n, year=2022, payment=payment)
        for n, payment in enumerate([-5.0, 9e5, 5e6])
    ]
    data_dir = write_dataset(
        tmp_path, provider_raw=[*rows, make_provider(npi=None, year=2023)]
    )
    low, borderline, high = (
        next_year_outlier_model(spark, data_dir).orderBy(NPI).collect()
    )
    assert 0 < low.probability < borderline.probability < 0.5 < high.probability < 1
    assert high.was_outlier is None


def test_segments_converge_with_low_inertia(spark, medium_dataset):
    pdf = provider_segments(spark, medium_dataset).toPandas()
    points = np.hstack(
        [np.log(pdf[[PAYMENT, BENEFICIARIES, SERVICES]]), pdf[list(PERCENTAGES)]]
    )
    points, segments = (points - points.mean(0)) / points.std(0), pdf[
        "segment"
    ].to_numpy()
    assert set(segments) == set(range(8))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(8)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[np.arange(len(pdf)), segments].sum() < 0.4 * (points**2).sum()
    )
    assert (squared_distances.argmin(1) == segments).mean() > 0.97


def test_extreme_outlier_does_not_collapse_other_segments(spark):
    feature = F.when(F.col("id") == 0, 1e12).otherwise(F.col("id"))
    segmented_df = with_segments(spark.range(1000), [feature, F.lit(0.1)], count=4)
    assert set(column(segmented_df, "segment")) == {0, 1, 2, 3}


def test_kmeans_does_not_rescan_input_on_each_iteration(spark, stages_of):
    points_df = spark.range(20_000, numPartitions=2).select(F.col("id").cast("double"))
    stages = stages_of(lambda: _run_kmeans(points_df, np.array([[0.0], [1.0]]), 40))
    assert 20_000 <= sum(stage.inputRecords() for stage in stages) < 2 * 20_000


@pytest.mark.parametrize("most_moved", [0, 10])
def test_kmeans_with_compaction_matches_lloyds_algorithm(spark, most_moved):
    points = np.random.default_rng(3).normal(size=(3000, 2)) * [2, 1]
    centroids, previous_segments = points[:4], -1
    while True:
        segments = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        if (segments != previous_segments).sum() <= most_moved:
            break
        centroids = np.array([points[segments == n].mean(0) for n in range(4)])
        previous_segments = segments
    points_df = spark.createDataFrame(points, ["x0", "x1"]).repartition(2)
    assert _run_kmeans(points_df, points[:4], most_moved) == pytest.approx(
        centroids, abs=1e-12
    )


def test_compaction_skips_only_points_near_cluster_boundary(spark):
    blocks_df = _pack_blocks(
        spark.range(101, numPartitions=1).select(F.col("id").cast("double"))
    )
    (block,) = column(
        _compact_blocks(blocks_df, np.array([[25.0], [75.0]]), reach=np.ones(2)),
        "block",
    )
    weights, coordinates = np.frombuffer(block).reshape(2, -1)
    assert sorted(zip(coordinates, weights)) == [
        (24, 49),
        (49, 1),
        (50, 1),
        (51, 1),
        (76, 49),
    ]


def test_injected_anomalies_rank_highest_with_correct_main_signal(providers):
    is_complete = (
        F.col(CHARGED).isNotNull() & (F.col(ALLOWED) > 0) & F.col(NPI).isNotNull()
    )
    is_injected = is_complete & (F.pmod(F.xxhash64(NPI, YEAR), F.lit(300)) == 0)
    inflated_charge = F.col(CHARGED) * F.when(F.col("planted"), 200).otherwise(1)
    df = providers.withColumn("planted", F.coalesce(is_injected, F.lit(False)))
    scored_pdf = score_anomalies(
        df.withColumn(CHARGED, inflated_charge), ["planted"]
    ).toPandas()
    injected_pdf = scored_pdf[scored_pdf["planted"]]
    assert len(injected_pdf) > 30
    assert (
        injected_pdf["anomaly_score"] > scored_pdf["anomaly_score"].quantile(0.97)
    ).mean() > 0.95
    assert (injected_pdf["main_signal"] == "markup").mean() > 0.9


def test_multivariate_outlier_outscores_typical_row_of_same_magnitude(spark):
    rng = np.random.default_rng(5)
    rows = [
        make_provider(npi=0, diabetes=40 + offset, ckd=40 + offset + rng.normal())
        for offset in rng.normal(0, 8, 400)
    ]
    rows += [
        make_provider(npi=1, diabetes=52.0, ckd=52.0),
        make_provider(npi=2, diabetes=52.0, ckd=28.0),
    ]
    scored_rows = (
        score_anomalies(make_df(spark, rows), [NPI])
        .orderBy(F.desc("anomaly_score"))
        .collect()
    )
    assert scored_rows[0][NPI] == 2
    assert 1 not in [row[NPI] for row in scored_rows[:20]]


def test_all_edge_case_rows_get_anomaly_score_and_rank(spark, awkward_dataset):
    scored_pdf = billing_anomaly_scores(spark, awkward_dataset).toPandas()
    assert len(scored_pdf) == len(awkward.providers())
    assert np.isfinite(scored_pdf["anomaly_score"]).all()
    expected_ranks = scored_pdf.groupby(YEAR)["anomaly_score"].rank(
        method="min", ascending=False
    )
    assert (scored_pdf["audit_rank"] == expected_ranks).all()
