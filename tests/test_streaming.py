"""Tests for streaming jobs, restarting for each input batch and replaying micro-batches to simulate crash recovery."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import unix_seconds

from imagetune import session
from imagetune.sources import quarantine
from imagetune.sources.tables import SCHEMAS
from imagetune.streaming import monitoring, running, sessions
from imagetune.streaming import pictures as picture_jobs
from tests import brute_force, pictures
from tests.comparing import assert_rows

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def timestamp_at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def minutes_since_noon(column: str):
    return ((unix_seconds(column) - int(NOON.timestamp())) / 60).cast("int")


class StreamHarness:
    """Appends rows to source tables and runs a streaming job until all available input is processed."""

    def __init__(self, spark, folder, job, *tables):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.tables = tables
        self.target = str(folder / "target")

    def land(self, *rows_per_table):
        for table, rows in zip(self.tables, rows_per_table):
            batch_df = session.create_local_df(
                self.spark, rows, SCHEMAS[table]
            ).coalesce(1)
            batch_df.write.mode("append").parquet(f"{self.folder}/{table}")

    def deliver(self, *rows_per_table, crash=False):
        self.land(*rows_per_table)
        self._run()
        if crash:
            commits_dir = self.folder / "target" / "progress" / "commits"
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
            self._run()

    def _run(self):
        streams = (
            running.read_parquet_stream(self.spark, f"{self.folder}/{table}", table)
            for table in self.tables
        )
        assert self.job(*streams, target=self.target).awaitTermination(120)


@pytest.fixture
def feed(spark, tmp_path):
    with session.settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    ):
        yield lambda job, *tables: StreamHarness(spark, tmp_path, job, *tables)


def test_files_are_ingested_exactly_once_or_quarantined(spark, feed):
    image = pictures.random_image(3, 5)
    first_file = ("a/u/train/001_0001.jpg", timestamp_at(0))
    second_file = ("a/u/002.b/002_0001.jpg", None)
    rows = [
        (path, "a", timestamp, 0, pictures.encode_png(image))
        for path, timestamp in (first_file, second_file)
    ]
    harness = feed(
        lambda stream, target: picture_jobs.ingest_files(stream, target, size=4),
        "image_files",
    )
    harness.deliver(
        [
            rows[0],
            rows[0],
            ("a/u/train/003_0001.jpg", "a", timestamp_at(9000), 4, b"junk"),
        ],
        crash=True,
    )
    harness.deliver(rows)

    stored_df = picture_jobs.read_records(spark, harness.target)
    expected_bytes = brute_force.stretch(image, 4).tobytes()
    accepted_df = quarantine.filter_accepted(stored_df).select(
        "label", "split", "source_height", "source_width", "image.data"
    )
    assert_rows(
        accepted_df,
        [(1, "train", 3, 5, expected_bytes), (2, None, 3, 5, expected_bytes)],
    )
    assert_rows(
        quarantine.filter_quarantined(stored_df).select("verdict", "content"),
        [("undecodable", b"junk")],
    )


def test_images_are_classified_exactly_once(spark, feed):
    model = pictures.random_model(pictures.small_network())
    examples = pictures.make_examples(4)
    rows = [
        (image_id, None, None, None, pictures.image(pixels))
        for image_id, _, pixels in examples
    ]
    harness = feed(
        lambda stream, target: picture_jobs.classify_images(stream, model, target),
        "decoded_images",
    )
    harness.deliver([*rows[:3], (9, None, None, None, None)])
    harness.deliver(rows[2:], crash=True)

    predictions_df = picture_jobs.read_predictions(spark, harness.target)
    log_probs = brute_force.output(model.network, model.weights.arrays, examples)
    assert_rows(
        quarantine.filter_accepted(predictions_df),
        [
            (image_id, int(scores.argmax()) + 1, math.exp(scores.max()))
            for image_id, scores in enumerate(log_probs)
        ],
    )
    assert_rows(
        quarantine.filter_quarantined(predictions_df).select("image_id", "verdict"),
        [(9, "unsound")],
    )


def test_running_accuracy_is_updated_after_each_batch(spark, feed):
    correct = (1, 7, 1, [0.0, 0.0], timestamp_at(0))
    incorrect = (2, 7, 2, [0.0, 0.0], None)
    invalid = (3, 8, 5, [0.0], None)
    harness = feed(monitoring.running_accuracy, "image_scores")
    table = monitoring.accuracy_table(harness.target)
    harness.deliver([correct, correct, invalid])
    assert_rows(table.read(spark), [(7, 1, 1, 1, math.log(2))])
    harness.deliver([correct, incorrect], crash=True)
    assert_rows(table.read(spark), [(7, 2, 1, 2, math.log(2))])


def loss(iteration, value, minute, run=1):
    return run, "train", "Loss", iteration, 1, value, timestamp_at(minute)


def test_late_arriving_older_row_does_not_overwrite_newer_row(spark, feed):
    harness = feed(monitoring.upsert_metrics, "run_scalars")
    harness.deliver(
        [loss(1, None, 50), loss(2, 1.0, 50), loss(3, math.nan, 50)], crash=True
    )
    harness.deliver([loss(1, 5.0, 10), loss(2, 0.5, 60), loss(3, math.inf, 50)])
    assert_rows(
        monitoring.points_table(harness.target)
        .read(spark)
        .select("iteration", "value"),
        [(1, None), (2, 0.5), (3, math.nan)],
    )


def test_running_query_processes_backlog_in_micro_batches_and_picks_up_new_files(
    spark, feed
):
    harness = feed(monitoring.upsert_metrics, "run_scalars")
    harness.land([loss(1, 1.0, 0)])
    harness.land([loss(2, 2.0, 1)])
    stream = running.read_parquet_stream(
        spark, f"{harness.folder}/run_scalars", "run_scalars", delivery_bytes=1
    )
    query = monitoring.upsert_metrics(stream, harness.target, every="100 milliseconds")
    try:
        query.processAllAvailable()
        harness.land([loss(1, 3.0, 2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [1, 1, 1]
    assert_rows(
        monitoring.points_table(harness.target)
        .read(spark)
        .select("iteration", "value"),
        [(1, 3.0), (2, 2.0)],
    )


def test_late_rows_are_aggregated_by_utc_event_hour(spark, feed):
    harness = feed(monitoring.hourly_loss, "run_scalars")
    harness.deliver(
        [
            loss(1, 0.0, 0),
            loss(2, math.nan, 59),
            loss(3, None, 60),
            loss(9, 1.0, 90_000),
        ]
    )
    harness.deliver(
        [loss(1, -0.0, 0), loss(2, -math.nan, 59), loss(3, None, 60), loss(1, 3.0, 1)],
        crash=True,
    )
    hourly_df = (
        monitoring.hourly_loss_table(harness.target)
        .read(spark)
        .withColumn("hour_start", minutes_since_noon("hour_start"))
    )
    assert_rows(
        hourly_df,
        [(1, 0, 3, 1, 1.5, 2), (1, 60, 1, 1, None, 3), (1, 90_000, 1, 0, 1.0, 9)],
    )


def test_late_row_merges_two_sessions(spark, feed):
    def read_sessions_in_minutes():
        minute_cols = {
            name: minutes_since_noon(name) for name in ("started_at", "ended_at")
        }
        return sessions.read_sessions(spark, harness.target).withColumns(minute_cols)

    harness = feed(sessions.training_sessions, "run_scalars")
    harness.deliver(
        [
            loss(1, 1.0, 0),
            loss(2, 1.0, 30),
            loss(2, 1.0, 90),
            loss(70_000, 1.0, 91),
            loss(5, 1.0, 60, run=2),
        ]
    )
    assert_rows(
        read_sessions_in_minutes(),
        [(1, 0, 30, 1, 2, 2), (1, 90, 91, 2, 70_000, 2), (2, 60, 60, 5, 5, 1)],
    )
    harness.deliver([loss(3, 1.0, 60), loss(1, 1.0, -31)], crash=True)
    assert_rows(
        read_sessions_in_minutes(),
        [(1, -31, -31, 1, 1, 1), (1, 0, 91, 1, 70_000, 4), (2, 60, 60, 5, 5, 1)],
    )


def test_checkpoint_is_ready_only_while_model_has_no_missing_or_extra_chunks(
    spark, feed
):
    def make_record(checkpoint_id):
        return checkpoint_id, 7, 10 * checkpoint_id, 1, 2, NOON

    def make_chunk(checkpoint_id, chunk_index, kind="model", value=0.5):
        return checkpoint_id, kind, "fc", "weight", [2], chunk_index, [value]

    harness = feed(monitoring.ready_checkpoints, "run_checkpoints", "checkpoint_chunks")
    table = monitoring.get_ready_checkpoints_table(harness.target)
    harness.deliver(
        [make_record(1), make_record(3)],
        [
            make_chunk(1, 0),
            make_chunk(1, 0),
            make_chunk(2, 0),
            make_chunk(2, 1),
            make_chunk(3, 0),
            make_chunk(3, 1),
        ],
    )
    assert_rows(table.read(spark), [(3, 7, 30, False, True)])
    late_chunks = [
        make_chunk(1, 1, value=math.nan),
        make_chunk(2, 1),
        make_chunk(2, 0, "velocity"),
        make_chunk(2, 1, "velocity"),
        make_chunk(3, 2),
    ]
    harness.deliver([make_record(2), make_record(1)], late_chunks, crash=True)
    assert_rows(table.read(spark), [(1, 7, 10, False, False), (2, 7, 20, True, True)])
