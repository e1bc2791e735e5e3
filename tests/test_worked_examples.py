"""Test report queries against hand-calculated results on small input tables."""

import math
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from imagetune import session
from imagetune.plans import checkpoints, files, history, images, scores
from imagetune.sources.tables import SCHEMAS
from tests.comparing import assert_rows

EARLY = datetime(2024, 5, 1, tzinfo=timezone.utc)
LATE = EARLY + timedelta(hours=1)


def run(run_id, **options):
    return {"run_id": run_id, "started_at": EARLY, **options}


TABLES = {
    # Images 1 to 4 have valid scores. Predicted classes are 1, 1, 3 and 1 with confidences 1, 1/2, 1 and 1/3.
    "image_scores": [
        (1, 7, 1, [2000.0, 0.0, 0.0]),
        (2, 7, 2, [1000.0, 1000.0, 0.0]),
        (2, 7, 2, [1000.0, 1000.0, 0.0]),
        (3, 7, 2, [0.0, 0.0, 3000.0]),
        (4, 7, 2, [5.0, 5.0, 5.0]),
        (5, 7, 4, [1.0, 2.0, 3.0]),
        (6, 7, 1, [1.0, math.nan, 3.0]),
    ],
    "training_runs": [
        run(1, learning_rate_decay=0.5, max_epoch=30),
        run(2, learning_rate=0.1, model_name="vgg16", max_epoch=1),
        run(3, learning_rate=0.5, learning_rate_decay=-1.0),
    ],
    "run_scalars": [
        (1, "train", "Loss", 1, 1, 9.0, EARLY),
        (1, "train", "Loss", 1, 1, 2.0, LATE),
        (1, "train", "Loss", 2, 1, 1.0, EARLY),
        (1, "train", "Loss", 3, 21, 10.5, EARLY),
        (1, "train", "Loss", 7, 21, 3.0, EARLY),
        (1, "train", "Loss", 7, 21, math.nan, LATE),
        (1, "train", "Loss", 9, 21, 10.0, EARLY),
        (1, "train", "Throughput", 2, 1, 40.0, EARLY),
        (1, "validation", "Top1Accuracy", 3, 21, 0.75, EARLY),
        (1, "validation", "Top1Accuracy", 9, 21, 0.25, EARLY),
        (2, "validation", "Top1Accuracy", 5, 1, 0.75, EARLY),
        (3, "train", "Loss", 2, 1, math.inf, EARLY),
    ],
    "run_checkpoints": [(10, 1, 2, 1, 4, EARLY), (11, 1, 7, 20, 4, LATE)],
    "checkpoint_chunks": [
        (10, "model", "fc", "weight", [4], 0, [0.0, 2.5]),
        (10, "model", "fc", "weight", [4], 0, [0.0, 2.5]),
        (10, "model", "fc", "weight", [4], 1, [2.5, 10.0]),
        (10, "velocity", "fc", "weight", [4], 0, [-50.0, 0.0, 0.0, 0.0]),
        (11, "model", "fc", "weight", [4], 0, [3.0, 3.0]),
        (11, "model", "fc", "weight", [4], 1, [3.0, 3.0]),
        (12, "model", "fc", "bias", [1], 0, [math.nan]),
    ],
    "image_files": [
        (path, "c", None, 5, None)
        for path in (
            "c/u/train/001_0001.jpg",
            "c/u/train/001_0001.jpg",
            "c/u/train/001_0002.jpg",
            "c/u/train/001_0003.jpg",
            "c/u/train/002_0001.jpg",
            "c/u/train/258_0001.jpg",
            "c/u/valid/002_0002.jpg",
            "c/u/test/003_0001.jpg",
            "c/u/004.big.cat/005.x/004_0001.jpg",
            "c/u/999.notes",
            "c/u/0005.dog/a",
        )
    ],
    # A grayscale pixel of 10; BGR (100, 200, 40) at 20% opacity, giving (20, 40, 8); and a truncated pixel buffer.
    "decoded_images": [
        (1, "train", 1, None, ("", 1, 1, 1, 0, bytes([10]))),
        (1, "train", 1, None, ("", 1, 1, 1, 0, bytes([10]))),
        (2, "train", None, None, ("", 1, 1, 4, 24, bytes([100, 200, 40, 51]))),
        (3, "test", 1, None, ("", 2, 2, 1, 0, bytes([1]))),
    ],
}

EXPECTED = {
    scores.per_class_metrics: [
        (7, 1, 1, 3, 1, 1 / 3, 1.0, 0.5),
        (7, 2, 3, 0, 0, None, 0.0, 0.0),
        (7, 3, 0, 1, 0, 0.0, None, 0.0),
    ],
    scores.confusion_counts: [
        (7, 1, 1, 1, 1.0, None),
        (7, 2, 1, 2, 2 / 3, 1),
        (7, 2, 3, 1, 1 / 3, 2),
    ],
    scores.hardest_images: [
        (7, 1, 3, 2, 3000.0, 3, 3),
        (7, 2, 4, 2, 1.098612, 1, 2),
        (7, 3, 2, 2, 0.693147, 1, 2),
        (7, 4, 1, 1, 0.0, 1, 1),
    ],
    scores.confidence_calibration: [
        (7, 3, 1, 0, 0.0, 1 / 3),
        (7, 5, 1, 0, 0.0, 0.5),
        (7, 9, 2, 1, 0.5, 1.0),
    ],
    history.epoch_curves: [
        (1, 1, 2, 1.5, 40.0, None, None),
        (1, 21, 2, 10.25, None, 0.25, None),
        (2, 1, 0, None, None, 0.75, None),
    ],
    history.diverged_runs: [(1, 3, 21, 1.0, 2, True), (3, 2, 1, None, 1, False)],
    history.learning_rate_schedule: [
        (1, 1, 1, 0.1),
        (1, 2, 1, 0.1 / 1.5),
        (1, 3, 21, 0.005),
        (1, 7, 21, 0.0025),
        (1, 9, 21, 0.002),
        (3, 2, 1, None),
    ],
    history.rank_runs: [
        (2, "vgg16", 257, 0.75, 1, 0.75, False, 1),
        (1, "vgg16", 257, 0.75, 21, 0.25, True, 2),
    ],
    history.compare_option_settings: [
        (0.1, 0.9, 0.0, False, 2, 2, 0.5, 0.75),
        (0.5, 0.9, 0.0, False, 1, 0, None, None),
    ],
    checkpoints.restart_plan: [
        (1, 9, "resume", 10, 2, 7),
        (3, 2, "start_over", None, 0, 2),
    ],
    checkpoints.parameter_histograms: [
        (10, "fc", "weight", 0, 1, 0.0, 10.0),
        (10, "fc", "weight", 2, 2, 0.0, 10.0),
        (10, "fc", "weight", 9, 1, 0.0, 10.0),
        (11, "fc", "weight", 0, 4, 3.0, 3.0),
    ],
    files.class_balance_by_split: [
        (1, 3, 0, 0, 0.75, False),
        (2, 1, 1, 0, 0.25, False),
        (3, 0, 0, 1, 0.0, True),
        *((label, 0, 0, 0, 0.0, False) for label in range(4, 258)),
    ],
    files.filter_class_files: [
        ("c/u/004.big.cat/005.x/004_0001.jpg", 4, "big.cat", True, 5),
        ("c/u/999.notes", 999, "notes", False, 5),
    ],
    images.channel_statistics: [
        ("train", "B", 2, 15.0, 5.0, -89.0),
        ("train", "G", 2, 25.0, 15.0, -92.0),
        ("train", "R", 2, 9.0, 1.0, -114.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        schema = session.arrow_schema(SCHEMAS[name])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])
