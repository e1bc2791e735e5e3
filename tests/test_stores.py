"""Tests for storage round trips, idempotent writes and filtered reads."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, input_file_name

from imagetune import session
from imagetune.operators import checkpoints, history
from imagetune.sources import splits
from imagetune.sources.checkpoint_archive import CheckpointArchive
from imagetune.sources.metric_log import SCALAR_SCHEMA, MetricLog
from imagetune.sources.tables import SCHEMAS, read_table
from imagetune.streaming import keyed_table
from tests import pictures
from tests.comparing import assert_rows

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def get_input_files(df):
    return {row[0] for row in df.select(input_file_name()).collect()}


def test_each_split_value_is_written_to_its_own_partition(spark, tmp_path):
    rows = list(
        enumerate(
            [
                "train",
                "Train",
                "",
                None,
                "a/b=%",
                "007",
                "7",
                "__HIVE_DEFAULT_PARTITION__",
            ]
        )
    )
    for _ in range(2):
        splits.write_splits(
            session.create_local_df(spark, rows, "n int, split string"), str(tmp_path)
        )
    assert_rows(splits.read_splits(spark, str(tmp_path), "n int"), rows)
    for row_id, split in rows:
        assert_rows(
            splits.read_split(spark, str(tmp_path), "n int", split), [(row_id,)]
        )


def test_metric_log_skips_duplicates_and_preserves_existing_files(
    spark, awkward, tmp_path
):
    log = MetricLog(spark, str(tmp_path))
    scalars_df = read_table(spark, awkward, "run_scalars")
    log.write_metrics(scalars_df.filter("epoch <= 2"))
    initial_files = get_input_files(log.scalars())
    for batch_df in (scalars_df.filter("epoch >= 2"), scalars_df, scalars_df.limit(0)):
        log.write_metrics(batch_df)
    assert initial_files < get_input_files(log.scalars())

    expected_df = scalars_df.distinct().withColumn(
        "run_id", col("run_id").cast("string")
    )
    assert_rows(log.scalars(), expected_df.collect())
    assert_rows(
        log.scalars("validation", 2),
        expected_df.filter("phase = 'validation' AND run_id = '2'").collect(),
    )
    loss_df = history.read_metric(log.scalars(), "train", "Loss", run_id="2")
    assert_rows(
        loss_df.select("iteration", "position"),
        [(iteration, iteration) for iteration in range(1, 9)],
    )


def test_metric_log_supports_concurrent_writes(spark, tmp_path):
    entries = [(f"run {i}", "train", "Loss", 1, 1, 0.5, NOON) for i in range(8)]
    log = MetricLog(spark, str(tmp_path))
    with ThreadPoolExecutor(len(entries)) as pool:
        list(
            pool.map(
                lambda entry: log.record(
                    session.create_local_df(spark, [entry], SCALAR_SCHEMA)
                ),
                entries,
            )
        )
    assert_rows(log.scalars().drop("written_at"), [entry[:-1] for entry in entries])


@pytest.mark.parametrize("weight", [0.01, 0.6, 0.99])
def test_smoothed_loss_matches_exponential_moving_average_over_long_run(spark, weight):
    """A spike near the float32 maximum must decay accurately, even down to very small values."""
    losses = [
        2.0**127 if step % 1700 == 500 else 2.0**-120 * (1 + step % 3)
        for step in range(6000)
    ]
    rows = [
        (1, "train", "Loss", 50 * step + 1, 1, loss, NOON)
        for step, loss in enumerate(losses)
    ]
    expected = losses[:1]
    for loss in losses[1:]:
        expected.append(weight * expected[-1] + (1 - weight) * loss)
    smoothed_df = history.smoothed_loss(
        session.create_local_df(spark, rows, SCHEMAS["run_scalars"]), weight
    ).orderBy("iteration")
    assert [row.smoothed for row in smoothed_df.collect()] == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def make_checkpoints(spark, *specs):
    """Build record and chunk DataFrames from (checkpoint_id, iteration, kinds); higher IDs get later save times."""
    records = [
        (checkpoint_id, 1, iteration, 1, 3, NOON + timedelta(hours=checkpoint_id))
        for checkpoint_id, iteration, _ in specs
    ]
    chunks = [
        (checkpoint_id, kind, "fc", "weight", [3], chunk_index, values)
        for checkpoint_id, _, kinds in specs
        for kind in kinds
        for chunk_index, values in enumerate(
            [[float(checkpoint_id), math.nan], [math.inf]]
        )
    ]
    return (
        session.create_local_df(spark, records, SCHEMAS["run_checkpoints"]),
        session.create_local_df(spark, chunks * 2, SCHEMAS["checkpoint_chunks"]),
    )


def test_newer_checkpoint_fully_replaces_older_one_with_same_key(spark, tmp_path):
    archive = CheckpointArchive(spark, str(tmp_path))
    all_kinds = ["model", "velocity"]
    archive.save(*make_checkpoints(spark, (2, 10, all_kinds), (3, 20, all_kinds)))
    # Simulate a partial file left by a save interrupted before writing its records.
    pictures.write_tree(
        tmp_path, {"v000002/values/kind=model/part-0.parquet": b"cut off"}
    )
    second_batch = make_checkpoints(
        spark, (4, 10, ["model"]), (1, 20, all_kinds), (5, 30, ["velocity"])
    )
    archive.save(*second_batch)
    stored_files = set(tmp_path.rglob("*"))
    archive.save(*second_batch)

    assert set(tmp_path.rglob("*")) == stored_files
    assert_rows(
        archive.records().select("iteration", "checkpoint_id"), [(10, 4), (20, 3)]
    )
    expected = [
        (3, 0, [3.0, math.nan]),
        (3, 1, [math.inf]),
        (4, 0, [4.0, math.nan]),
        (4, 1, [math.inf]),
    ]
    assert_rows(
        archive.chunks("model").select("checkpoint_id", "chunk", "vals"), expected
    )
    assert_rows(
        archive.chunks("velocity").select("checkpoint_id", "chunk", "vals"),
        expected[:2],
    )


@pytest.mark.parametrize(
    ("kind", "column"), [("model", "vals"), ("velocity", "velocity")]
)
def test_model_and_velocity_load_independently(spark, kind, column):
    loaded_df = checkpoints.load_latest(
        *make_checkpoints(spark, (2, 20, ["model", "velocity"]), (3, 10, ["model"])),
        kinds=[kind],
    )
    assert loaded_df.columns[-2:] == ["shape", column]
    assert_rows(loaded_df, [(1, "fc", "weight", 2, 20, [3], [2.0, math.nan, math.inf])])


def test_keyed_table_preserves_rows_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MIN_CHANGES_TO_FOLD", 2)
    table, expected = (
        keyed_table.KeyedTable(str(tmp_path), "key int, value int", ["key"]),
        {},
    )
    assert table.read(spark).isEmpty()
    for step in range(6):
        changes = [(step % 3, -step, False), (9, step, step % 2 == 0)]
        table.upsert(
            session.create_local_df(
                spark, changes, "key int, value int, is_deleted boolean"
            )
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert_rows(
            table.read(spark),
            [item for item in expected.items() if item[1] is not None],
        )
    assert list(tmp_path.glob("*-whole"))
