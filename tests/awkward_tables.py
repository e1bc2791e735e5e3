"""Generate small synthetic test tables with a high proportion of edge cases."""

from __future__ import annotations

import math
import random
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import pictures

FIXED_TABLES = ("network_layers", "saved_models", "saved_weights", "weight_files")
NOT_FINITE = [math.nan, math.inf, -math.inf]
START = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Run 1 is a hot key with over a third of the rows. Its iterations straddle many block boundaries.
RUN_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 10**12]


def _random_iteration(draw: random.Random, run_id: int) -> int:
    return (
        draw.randrange(1, 9)
        if run_id != 1
        else draw.randrange(1, 400) * 2**14 + draw.randrange(-2, 3)
    )


def _generate_files(draw: random.Random):
    filenames = [
        "001_0001.jpg",
        "257_0002.jpg",
        "000_0003.jpg",
        "258_0004.jpg",
        "002_0005.JPG",
        "002_0006.jpg\n",
    ]
    filenames += [
        "_003_0007.jpg",
        "１03_0008.jpg",
        "004.notes",
        "005.",
        "1001_0009.jpg",
        "007_0010.jpg",
        "008_0011.jpg",
    ]
    for top_dir in ("a", "b c+%41é", "_d"):
        for subdir in (
            "train",
            "valid",
            "test",
            "Train",
            "test/deeper",
            "012.cat",
            "013./x",
            "0014.dog",
            ".015.x",
        ):
            for filename in filenames:
                png_bytes = pictures.encode_png(
                    pictures.random_image(
                        3, 4, draw.choice([1, 3, 4]), draw.randrange(99)
                    )
                )
                content = draw.choice(
                    [png_bytes] * 6 + [png_bytes[:40], b"", None, b"text"]
                )
                yield f"{top_dir}/upload/{subdir}/{filename}", top_dir, None, len(
                    content or b""
                ), content
    yield "001_0001.jpg", "", START, 0, None
    yield "a/upload/train", "a", START, 1, b"x"


def _images(draw: random.Random):
    for i in range(150):
        pixels = pictures.random_image(
            draw.choice([1, 2, 7, 41]),
            draw.choice([1, 3, 10]),
            draw.choice([1, 3, 4]),
            i,
        )
        valid_image = pictures.image(pixels)
        invalid_images = [
            None,
            (None,) * 6,
            ("x", -1, -1, -1, -1, b""),
            ("x", -1, -1, 1, 0, b"a"),
            (*valid_image[:5], valid_image[5][1:]),
        ]
        invalid_images += [
            ("x", 1, 1, 2, 0, b"ab"),
            ("x", 2**31 - 1, 2**31 - 1, 4, 24, b"a"),
        ]
        split = draw.choice(
            ["train"] * 5
            + ["valid", "valid", "test", "test", "Train", "", None, "a/b=%", "007"]
        )
        label = draw.choice([257] * 5 + [1, 2, 3, 4, 0, 258, None])
        yield i - 20, split, label, None, (
            valid_image if draw.random() < 0.8 else draw.choice(invalid_images)
        )


def _generate_runs(draw: random.Random):
    for run_id in [1, 2, 3, 4, 5, 7, 10**12]:
        model_config = (
            draw.choice([None, "vgg16", "VGG16"]),
            draw.choice([None, 257]),
            None,
            draw.choice([None, 3, 50]),
        )
        rates = draw.choice([None, 0.1, 0.0]), draw.choice([None, -1.0, -0.5, 0.01])
        yield run_id, None, START, *model_config, *rates, None, draw.choice(
            [None, 0.9]
        ), None, draw.choice([None, False]), None


def _scalars(draw: random.Random):
    series = [("train", "Loss")] * 8 + [("validation", "Top1Accuracy")] * 2
    series += [
        ("train", "Throughput"),
        ("validation", "Top5Accuracy"),
        ("validation", "Loss"),
        ("Train", "loss"),
    ]
    for _ in range(9000):
        run_id = draw.choice(RUN_IDS)
        value = (
            draw.choice([None, *NOT_FINITE, 0.0, 3e38])
            if draw.random() < 0.1
            else draw.randrange(1, 9) / 4
        )
        written_at = START + timedelta(
            minutes=30 * draw.randrange(600), microseconds=draw.randrange(2)
        )
        yield run_id, *draw.choice(series), _random_iteration(
            draw, run_id
        ), draw.choice([1, 2, 20, 21, 41]), value, written_at
    for value in (None, 1.0, math.inf, math.nan):
        for epoch in (1, 2):
            yield 8, "train", "Loss", 1, epoch, value, START


def _generate_checkpoint_records(draw: random.Random):
    for checkpoint_id in range(5, 100):
        run_id = draw.choice(RUN_IDS)
        yield checkpoint_id, run_id, _random_iteration(
            draw, run_id
        ), 1, 7, START + timedelta(hours=draw.randrange(2))


def _generate_checkpoint_chunks(draw: random.Random):
    layout = [
        ("a", "weight", 0, 2),
        ("a", "weight", 1000, 2),
        ("a", "bias", 0, 1),
        ("b", "weight", 0, 2),
    ]
    for checkpoint_id in range(95):
        values = draw.choice(
            [
                [0.0],
                [1.5],
                [-1.0, 0.0, 0.1, 2.0],
                [-3e38, 3e38, 1e-30],
                [0.5, 1.0, *NOT_FINITE],
            ]
        )
        for kind in draw.choice(
            [["model"], ["model", "velocity"], ["model", "velocity"]]
        ):
            for layer, param, chunk, size in layout:
                if draw.random() > 0.04:
                    yield checkpoint_id, kind, layer, param, [
                        size,
                        chunk,
                    ], chunk, draw.choices(values, k=size)


def _scores(draw: random.Random):
    for i in range(600):
        values = draw.choice(
            [
                [0.0, -0.0],
                [1.0, 2.0, 2.5],
                [-4000.0, 3000.0, 3001.0],
                [0.0] * 9 + [None, *NOT_FINITE],
            ]
        )
        logits = (
            draw.choices(values, k=draw.choice([0, 1, 3, 8, 8, 10]))
            if draw.random() > 0.05
            else None
        )
        yield i, draw.choice(RUN_IDS), draw.choice(
            [None, 0, -(2**31), 1, 1, 2, 3, 5, 6, 9]
        ), logits, None
    yield 600, 9, None, None, None


def write(output_dir: Path, source_dir: str) -> str:
    """Write the edge-case tables to ``output_dir``, using the schemas and fixed tables from ``source_dir``."""
    draw = random.Random(7)
    generators = {
        "image_files": _generate_files,
        "decoded_images": _images,
        "training_runs": _generate_runs,
        "run_scalars": _scalars,
        "run_checkpoints": _generate_checkpoint_records,
        "checkpoint_chunks": _generate_checkpoint_chunks,
        "image_scores": _scores,
    }
    for name, generate_rows in generators.items():
        rows, schema = list(generate_rows(draw)), pq.read_schema(
            f"{source_dir}/{name}.parquet"
        )
        if name != "training_runs":
            rows += draw.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        draw.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    for name in FIXED_TABLES:
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)
