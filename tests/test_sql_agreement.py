"""Tests that each named query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from imagetune.plans import (
    checkpoints,
    files,
    history,
    images,
    models,
    sampling,
    scores,
)
from tests.comparing import assert_matches_sql, run_sql

QUERIES = [
    (files.prepare_dataset_splits, files.FILE_SPLITS_SQL),
    (files.filter_class_files, files.CLASS_FILES_SQL),
    (files.label_from_path, files.PATH_LABELS_SQL),
    (files.class_balance_by_split, files.CLASS_BALANCE_SQL),
    (images.images_to_tensors, images.IMAGE_TENSORS_SQL),
    (images.normalize_channels, images.NORMALIZED_TENSORS_SQL),
    (images.channel_statistics, images.CHANNEL_STATISTICS_SQL),
    (images.write_splits, images.STORED_RECORDS_SQL),
    (sampling.split_dataset, sampling.SPLIT_BY_SIZE_SQL),
    (sampling.split_by_share, sampling.SPLIT_BY_PERCENTAGE_SQL),
    (sampling.sample_rows, sampling.SAMPLES_SQL),
    (sampling.shuffle_rows, sampling.EPOCH_POSITIONS_SQL),
    (sampling.assign_batches, sampling.BATCH_PLACES_SQL),
    (scores.nll_loss, scores.MEAN_LOSS_SQL),
    (scores.top_k_accuracy, scores.TOP_K_ACCURACY_SQL),
    (scores.top1_accuracy, scores.TOP1_ACCURACY_SQL),
    (scores.top5_accuracy, scores.TOP5_ACCURACY_SQL),
    (scores.per_class_metrics, scores.PER_CLASS_METRICS_SQL),
    (scores.confusion_counts, scores.CONFUSION_COUNTS_SQL),
    (scores.hardest_images, scores.HARDEST_IMAGES_SQL),
    (scores.confidence_calibration, scores.CALIBRATION_SQL),
    (history.write_metrics, history.STORED_SERIES_SQL),
    (history.read_metric, history.LOSS_SERIES_SQL),
    (history.epoch_curves, history.EPOCH_CURVES_SQL),
    (history.smoothed_loss, history.SMOOTHED_LOSS_SQL),
    (history.diverged_runs, history.DIVERGED_RUNS_SQL),
    (history.learning_rate_schedule, history.LEARNING_RATES_SQL),
    (history.rank_runs, history.RUN_RANKING_SQL),
    (history.compare_option_settings, history.OPTION_RESULTS_SQL),
    (checkpoints.save_checkpoint, checkpoints.ARCHIVED_CHECKPOINTS_SQL),
    (checkpoints.load_checkpoint, checkpoints.LATEST_PARAMETERS_SQL),
    (checkpoints.audit_checkpoints, checkpoints.CHECKPOINT_AUDIT_SQL),
    (checkpoints.parameter_histograms, checkpoints.PARAMETER_HISTOGRAMS_SQL),
    (checkpoints.weight_drift, checkpoints.WEIGHT_DRIFT_SQL),
    (checkpoints.best_checkpoint, checkpoints.BEST_CHECKPOINTS_SQL),
    (checkpoints.restart_plan, checkpoints.RESTART_PLAN_SQL),
]


@pytest.fixture(params=["tables", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


def test_transferred_weights_match_reference_sql(spark, tables):
    assert_matches_sql(
        models.transfer_weights(spark, tables), models.TRANSFERRED_WEIGHTS_SQL, tables
    )


def assert_quantiles(quantiles, values, probabilities):
    assert list(quantiles) == sorted(quantiles)
    for quantile, probability in zip(quantiles, probabilities):
        assert quantile in values
        assert sum(value < quantile for value in values) <= (probability + 0.01) * len(
            values
        )
        assert sum(value <= quantile for value in values) >= (probability - 0.01) * len(
            values
        )


def test_parameter_quantiles_are_within_one_percent(spark, folder):
    sql = """
    SELECT kind, layer, param, list(v::DOUBLE) AS vals
    FROM (SELECT *, unnest(vals) AS v FROM (SELECT DISTINCT * FROM checkpoint_chunks)) WHERE isfinite(v) GROUP BY ALL
    """
    groups = {
        (row["kind"], row["layer"], row["param"]): row["vals"]
        for row in run_sql(sql, folder).to_pylist()
    }
    rows = checkpoints.approx_parameter_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row[:3]]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quantiles([row.p05, row.p50, row.p95], values, [0.05, 0.5, 0.95])


def test_loss_bands_are_within_one_percent(spark, folder):
    sql = f"""
    SELECT coalesce(model_name, 'vgg16') AS model, coalesce(class_num, 257) AS classes, epoch,
           list(value::DOUBLE) AS vals, count(DISTINCT run_id) AS runs
    FROM ({history.LATEST_POINTS_SQL}) JOIN training_runs USING (run_id)
    WHERE phase = 'train' AND tag = 'Loss' AND isfinite(value) GROUP BY ALL
    """
    groups = {
        (row["model"], row["classes"], row["epoch"]): row
        for row in run_sql(sql, folder).to_pylist()
    }
    rows = history.approx_loss_bands(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row[:3]]
        assert row.points == len(group["vals"])
        assert abs(row.runs - group["runs"]) <= 1 + 0.05 * group["runs"]
        assert_quantiles([row.p10, row.p50, row.p90], group["vals"], [0.1, 0.5, 0.9])
