"""Tests for physical plan properties that determine query scalability."""

import re
from itertools import pairwise

import pytest

from imagetune import session
from imagetune.jobs import datasets, scoring
from imagetune.model.network import Network
from imagetune.operators import evaluation, sampling
from imagetune.plans import checkpoints, files, history, inputs, scores
from imagetune.sources.metric_log import MetricLog
from imagetune.sources.tables import read_table
from tests import pictures


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operators(plan_text, name):
    """Return the detail blocks of a formatted plan for operators with the given name."""
    return [
        block
        for block in re.split(r"\n\n+", plan_text)
        if re.match(rf"\(\d+\) {name}\b", block)
    ]


def test_load_dataset_uses_one_udf_pass_without_shuffle(spark, tables, plan):
    plan_text = plan(
        datasets.load_dataset(spark, read_table(spark, tables, "image_files"))
    )
    assert (
        len(find_operators(plan_text, "ArrowEvalPython"))
        == plan_text.count("imagetune_decode_picture(")
        == 1
    )
    assert not find_operators(plan_text, "Exchange")


def test_filter_on_udf_output_does_not_repeat_inference(spark, tables, plan):
    evaluated_df = scoring.evaluate_files(
        read_table(spark, tables, "image_files"),
        pictures.random_model(pictures.small_network()),
    )
    plan_text = plan(evaluated_df.filter("label_rank > 1 AND verdict = 'ok'"))
    assert (
        len(find_operators(plan_text, "ArrowEvalPython"))
        == plan_text.count("imagetune_decode_picture(")
        == 1
    )


def test_split_dataset_does_not_shuffle(spark, tables, plan):
    assert not find_operators(
        plan(sampling.split_dataset(spark.range(100), "id", 10, 10)), "Exchange"
    )


@pytest.mark.parametrize(
    "query",
    [files.label_from_path, files.filter_class_files, files.class_balance_by_split],
)
def test_path_queries_prune_content_column(spark, tables, plan, query):
    assert "content" not in plan(query(spark, tables))


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (scores.top_k_accuracy, "logits"),
        (scores.hardest_images, "logits"),
        (checkpoints.audit_checkpoints, "vals"),
        (checkpoints.restart_plan, "vals"),
    ],
)
def test_arrays_are_reduced_before_any_shuffle(spark, tables, plan, query, column):
    exchanges = find_operators(plan(query(spark, tables)), "Exchange")
    assert exchanges and not any(f"{column}#" in exchange for exchange in exchanges)


@pytest.mark.parametrize(
    "query", [history.read_metric, history.smoothed_loss, history.diverged_runs]
)
def test_raw_run_metrics_are_not_shuffled_to_single_partition(
    spark, tables, plan, query
):
    plan_text = plan(query(spark, tables))
    for child, operator in pairwise(re.split(r"\n\n+", plan_text)):
        if re.search(r"hashpartitioning\(run_id#\d+L, \d+\)|SinglePartition", operator):
            assert (
                "partial_" in child
            ), "only partial aggregates may be shuffled by run alone"
    assert all(
        "EqualTo(tag,Loss)" in scan for scan in find_operators(plan_text, "Scan")
    )


def test_hardest_images_uses_partial_window_group_limit(spark, tables, plan):
    assert any(
        "Partial" in limit
        for limit in find_operators(
            plan(scores.hardest_images(spark, tables)), "WindowGroupLimit"
        )
    )


def test_metric_log_prunes_partitions_when_reading_one_run(
    spark, tiny_tables, tmp_path, plan
):
    log = MetricLog(spark, str(tmp_path))
    log.write_metrics(read_table(spark, tiny_tables, "run_scalars"))
    [scan] = find_operators(plan(log.scalars("train", "7")), "Scan")
    assert re.search(
        r"PartitionFilters: .*phase#\d+ = train.*run_group#\d+ = \d+", scan
    )
    assert "EqualTo(run_id,7)" in scan


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return count_shuffled_rows(
            node.plan() if name.endswith("QueryStage") else node.executedPlan()
        )
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


@pytest.mark.parametrize(
    ("source", "table", "key"),
    [
        (inputs.files, "image_files", "path"),
        (inputs.sound_images, "decoded_images", "image_id"),
    ],
)
def test_deduplication_shuffles_only_duplicate_keys(
    spark, tables, monkeypatch, source, table, key
):
    monkeypatch.setattr(session, "JOIN_BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(session, "estimated_bytes", lambda df: 1 << 40)
    deduplicated_df = source(spark, tables)
    keys = [row[key] for row in deduplicated_df.collect()]
    duplicate_key_count = (
        read_table(spark, tables, table)
        .groupBy(key)
        .count()
        .filter("count > 1")
        .count()
    )
    assert (
        0
        < count_shuffled_rows(deduplicated_df._jdf.queryExecution().executedPlan())
        <= duplicate_key_count
        < len(set(keys))
        == len(keys)
    )


def test_load_checkpoint_shuffles_only_selected_checkpoints(spark, tables):
    plan_text = (
        checkpoints.load_checkpoint(spark, tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange hashpartitioning" not in plan_text.split("BroadcastHashJoin")[1]


def test_load_checkpoint_filters_before_shuffle_when_selection_exceeds_broadcast_limit(
    spark, tiny_tables, monkeypatch
):
    expected = checkpoints.load_checkpoint(spark, tiny_tables).collect()
    monkeypatch.setattr(session, "JOIN_BROADCAST_LIMIT_BYTES", 0)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        checkpoint_df = checkpoints.load_checkpoint(spark, tiny_tables)
        filter_subplan = (
            checkpoint_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("BroadcastHashJoin [_word")[1]
        )
        assert "Exchange" not in filter_subplan.split("FileScan")[0]
        assert expected and sorted(map(str, checkpoint_df.collect())) == sorted(
            map(str, expected)
        )


def test_histograms_shuffle_values_once(spark, tables, plan):
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        exchanges = find_operators(
            plan(checkpoints.parameter_histograms(spark, tables)), "Exchange"
        )
    assert (
        sum(
            bool(re.search(r"\b(vals|buf|chunks)#", exchange)) for exchange in exchanges
        )
        == 1
    )


def test_expensive_network_is_scored_with_one_partition_per_core(
    spark, tiny_tables, monkeypatch
):
    monkeypatch.setattr(Network, "is_costly", True)
    model = pictures.random_model(pictures.small_network())
    images_df = pictures.create_images_df(spark, pictures.make_examples(20))
    evaluated_files_df = scoring.evaluate_files(
        read_table(spark, tiny_tables, "image_files"), model
    )
    for evaluated_df in (
        evaluation.evaluate_images(images_df.coalesce(1), model),
        evaluated_files_df,
    ):
        assert evaluated_df.rdd.getNumPartitions() == session.cores(spark)
