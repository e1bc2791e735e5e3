"""Tests for listing, labelling, decoding and validating image files."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, substring

from imagetune import session
from imagetune.jobs import datasets, scoring
from imagetune.operators import files, images
from imagetune.plans import files as file_queries
from imagetune.plans import images as image_queries
from imagetune.sources import quarantine, snapshots, splits
from imagetune.sources.files import Location, read_files, scan_files
from imagetune.sources.tables import deduplicate_scan, read_table
from tests import brute_force, pictures
from tests.comparing import assert_rows


def create_files_df(spark, contents):
    return session.create_local_df(
        spark, list(contents.items()), "path string, content binary"
    )


def test_directory_scan_preserves_paths_and_skips_hidden_and_empty_files(
    spark, tmp_path
):
    visible = {
        "top.txt": b"1",
        "a b/c+d/100%25 (1).jpg": b"2",
        "deep/er/still/x": b"3",
        "key=value/y": b"3",
    }
    skipped = {".hidden": b"4", "_staging/z": b"5", "a b/_c=d": b"6", "empty": b""}
    root = pictures.write_tree(tmp_path / "_my pictures+", visible | skipped)
    assert_rows(
        scan_files(spark, f"{root}/").select("path", "content"), list(visible.items())
    )
    assert {row.path for row in read_files(spark, root).collect()} == {
        f"my pictures+/{path}" for path in visible
    }


def test_glob_matches_intermediate_directories(spark, tmp_path):
    root = pictures.write_tree(
        tmp_path / "store",
        dict.fromkeys(["a/train/1", "b/train/c/2", "b/test/3"], b"x"),
    )
    assert_rows(
        read_files(spark, f"{root}/*/train").select("path"),
        [("store/a/train/1",), ("store/b/train/c/2",)],
    )


@pytest.mark.parametrize("pattern", ["", "/*/{train,top}*"])
def test_distributed_listing_matches_driver_listing(
    spark, tmp_path, monkeypatch, pattern
):
    contents = {
        f"c {n % 20}+%25/train/{'d/' * (n % 7)}{n}.gz": b"x" * n for n in range(60)
    }
    contents |= dict.fromkeys(
        ["a/top", "_a/train/1", "a/train/.2", "a/train/_k=v/3", "a/train/4._COPYING_"],
        b"y",
    )
    root = (
        pictures.write_tree(
            tmp_path / "_my pictures+", contents | {"a/train/big": bytes(5 << 20)}
        )
        + pattern
    )
    expected_df = scan_files(spark, root)
    monkeypatch.setattr("imagetune.sources.files.SMALL_TREE_FILES", 10)
    actual_df = scan_files(spark, root)
    assert actual_df.inputFiles() == [] and actual_df.dtypes == expected_df.dtypes
    assert len(rows := sorted(actual_df.collect())) == 61 and rows == sorted(
        expected_df.collect()
    )
    assert (
        "EvalPython"
        not in actual_df.select("path")._jdf.queryExecution().executedPlan().toString()
    )


def test_lossless_formats_decode_exactly_regardless_of_extension(spark):
    grey_alpha = pictures.random_image(3, 2, 2)
    originals = {
        f"{channels}.jpg": pictures.random_image(5, 7, channels)
        for channels in (1, 3, 4)
    }
    contents = {path: pictures.encode_png(pixels) for path, pixels in originals.items()}
    contents |= {
        "bmp": pictures.encode_bmp(originals["3.jpg"]),
        "2.jpg": pictures.encode_png(grey_alpha),
    }
    originals |= {"bmp": originals["3.jpg"], "2.jpg": grey_alpha[:, :, [0, 0, 0, 1]]}
    decoded_df = files.scan_images(create_files_df(spark, contents)).select("image.*")
    assert_rows(
        decoded_df,
        [(path, *pictures.image(pixels)[1:]) for path, pixels in originals.items()],
    )


def test_png_bit_depths_and_palettes_decode_to_8_bit_channels(spark):
    contents = {
        "2 bits": pictures.encode_png_rows([bytes([0b00011011])], 4, 2, 0),
        "16 bits": pictures.encode_png_rows([bytes([100, 100, 255, 255])], 2, 16, 0),
        "palette": pictures.encode_png_rows(
            [bytes([1, 0])], 2, 8, 3, palette=bytes([1, 2, 3, 4, 5, 6])
        ),
    }
    decoded_df = files.scan_images(create_files_df(spark, contents)).select(
        "path", "image.nchannels", "image.data"
    )
    expected = [
        ("2 bits", 1, [0, 85, 170, 255]),
        ("16 bits", 1, [100, 255]),
        ("palette", 3, [6, 5, 4, 3, 2, 1]),
    ]
    assert_rows(
        decoded_df,
        [(path, channels, bytes(values)) for path, channels, values in expected],
    )


def test_decoding_matches_spark_image_source(spark, tiny_tables, tmp_path):
    rows = brute_force.read_rows(tiny_tables, "image_files")
    contents = {
        row["path"]: row["content"]
        for row in rows
        if row["content"] and not re.search("/[._]", row["path"])
    }
    paths = list(contents)
    root = pictures.write_tree(
        tmp_path, {str(index): contents[path] for index, path in enumerate(paths)}
    )
    expected = []
    for [image] in (
        spark.read.format("image").option("dropInvalid", True).load(root).collect()
    ):
        pixels = np.frombuffer(image.data, np.uint8).reshape(-1, image.nChannels)
        means = np.broadcast_to(pixels[:, :3].mean(axis=0), 3).tolist()
        expected.append(
            (paths[int(image.origin.rsplit("/", 1)[1])], *image[1:5], *means)
        )
    assert len(expected) > 100
    assert_rows(file_queries.scan_images(spark, tiny_tables), expected)


@pytest.fixture
def judged_files(spark):
    """Return (path, content, expected verdict) tuples. The corrupt files are synthetic test data."""
    pixels = pictures.random_image(40, 40)
    png = pictures.encode_png(pixels)
    bmp = pictures.encode_bmp(pixels)
    jpeg = pictures.transcode(spark, pixels, "jpeg")
    return [
        ("a/001_0001.jpg", jpeg, "ok"),
        ("a/257_0002.jpg", png, "ok"),
        ("a/001_0003.jpg", jpeg + b"trailer", "ok"),
        ("_a/001_0004.jpg", None, "hidden"),
        ("a/notes", None, "unread"),
        ("a/more notes", b"", "empty"),
        ("a/001_0005.JPG", b"junk", "misnamed"),
        ("a/000_0006.jpg", b"junk", "bad_label"),
        ("a/258_0007.jpg", png, "bad_label"),
        ("a/001_0008.jpg", b"junk", "undecodable"),
        ("a/001_0009.jpg", jpeg[:-200], "undecodable"),
        ("a/001_0010.jpg", jpeg[:30], "undecodable"),
        ("a/001_0011.jpg", png[:-12], "undecodable"),
        ("a/001_0012.jpg", png[:200] + png[-12:], "undecodable"),
        ("a/001_0013.jpg", bmp[:-1], "undecodable"),
        ("a/001_0014.jpg", bmp[:18] + b"\xff\x7f\0\0" * 2 + bmp[26:], "undecodable"),
        (
            "a/001_0016.jpg",
            pictures.encode_png_rows([bytes(pixels[0])] * 5000, 5000, 8, 0) + png,
            "undecodable",
        ),
        (
            "a/001_0017.jpg",
            jpeg.replace(b"\x08\0\x28\0\x28", b"\x08\x7f\xff\x7f\xff") + bytes(200_000),
            "undecodable",
        ),
        ("a/001_0015.jpg", pictures.transcode(spark, pixels, "gif"), "undecodable"),
    ]


def test_invalid_files_are_quarantined_with_their_content(
    spark, judged_files, tmp_path
):
    files_df = create_files_df(
        spark, {path: content for path, content, _ in judged_files}
    )
    validated_df = datasets.validate_folders(spark, files_df, str(tmp_path))
    assert_rows(
        validated_df.select("path", "verdict"),
        [(path, verdict) for path, _, verdict in judged_files],
    )
    quarantined_df = quarantine.filter_quarantined(validated_df).select(
        "path", "content", "verdict"
    )
    assert_rows(quarantined_df, [row for row in judged_files if row[2] != "ok"])


def test_very_large_image_decodes_or_raises_instead_of_being_dropped(spark):
    side = 16_392
    grey_png = pictures.encode_png_rows(
        [bytes(side // 8)] * (side - 1) + [b"\xff" * (side // 8)], side, 1, 0
    )
    decoded_df = files.scan_images(
        create_files_df(spark, {"large": grey_png}), on_error="drop"
    )
    assert decoded_df.selectExpr(
        "length(image.data)", "substring(image.data, -1)"
    ).first() == (side * side, b"\xff")
    colour_png = pictures.encode_png_rows(
        [bytes(3400)] * 27_200, 27_200, 1, 3, palette=bytes(range(6))
    )
    with pytest.raises(
        Exception, match="Too large for a row, at 27200 by 27200 pixels: huge"
    ):
        files.scan_images(
            create_files_df(spark, {"huge": colour_png}), on_error="drop"
        ).count()


def test_jobs_accept_flat_tables_partitioned_tables_and_directory_trees(
    spark, tmp_path
):
    contents = pictures.build_class_files(pictures.make_examples(9))
    files_df = create_files_df(
        spark, {f"tree/{path}": content for path, content in contents.items()}
    )
    files_df.write.parquet(f"{tmp_path}/flat")
    partitioned_df = files_df.withColumns(
        {"year": lit(2024), "part": substring("path", 8, 1)}
    )
    partitioned_df.write.partitionBy("year", "part").parquet(f"{tmp_path}/partitioned")
    pictures.write_tree(tmp_path / "tree", contents)
    model = pictures.random_model(pictures.small_network())
    saved_model = snapshots.save_model(spark, model, f"{tmp_path}/model")
    for source in (f"{tmp_path}/{name}" for name in ("flat", "partitioned", "tree")):
        assert (
            datasets.prepare_splits(spark, source, f"{source}-splits", 2, 2).count()
            == 9
        )
        assert (
            scoring.predict_folder(
                spark, source, model, "model", f"{source}-predictions"
            ).count()
            == 9
        )
        assert scoring.evaluate_folder(spark, source, saved_model).first().total == 9


def test_read_files_respects_explicit_format_and_rejects_wrong_schema(spark, tmp_path):
    spark.range(1, numPartitions=1).write.parquet(path := f"{tmp_path}/numbers")
    assert read_files(spark, Location(path, "tree")).count() == 1
    with pytest.raises(ValueError, match="lacks"):
        read_files(spark, path)


def test_load_dataset_with_quarantine_materializes_decoded_images(spark, tmp_path):
    files_df = create_files_df(
        spark, pictures.build_class_files(pictures.make_examples(6))
    )
    materialized_df = datasets.load_dataset(
        spark, files_df, size=5, quarantine_folder=str(tmp_path)
    )
    assert (
        "imagetune_decode_picture"
        not in materialized_df._jdf.queryExecution().toString()
    )
    assert sorted(materialized_df.collect()) == sorted(
        datasets.load_dataset(spark, files_df, size=5).collect()
    )


def test_invalid_file_raises_with_its_path_by_default(spark):
    with pytest.raises(Exception, match="No label in the name of a/readme"):
        files.label_from_path(create_files_df(spark, {"a/readme": b""})).collect()
    with pytest.raises(Exception, match="undecodable file a/001_0001.jpg"):
        files.scan_images(create_files_df(spark, {"a/001_0001.jpg": b"junk"})).count()
    with pytest.raises(Exception, match="misnamed file a/cat.jpg"):
        datasets.load_dataset(
            spark,
            create_files_df(
                spark, {"a/cat.jpg": pictures.encode_png(pictures.random_image(2, 2))}
            ),
        ).count()
    assert (
        datasets.load_dataset(
            spark, create_files_df(spark, {"a/.cat.jpg": b"junk", "a/b": b""})
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="on_error"):
        files.scan_images(create_files_df(spark, {}), on_error="ignore")


def test_load_dataset_normalizes_tensors_with_given_mean_and_deviation(spark, tmp_path):
    rows = pictures.make_examples(5)
    root = pictures.write_tree(tmp_path, pictures.build_class_files(rows))
    dataset_df = datasets.load_dataset(
        spark, root, size=6, mean=(1, 2, 3), deviation=(1, 2, 4)
    )
    tensors = (
        (brute_force.stretch(pixels, 6) - np.array([1, 2, 3])) / [1, 2, 4]
        for _, _, pixels in rows
    )
    expected = [
        (row[1], [3, 6, 6], tensor.transpose(2, 0, 1).ravel().tolist())
        for row, tensor in zip(rows, tensors)
    ]
    assert_rows(dataset_df.select("label", "tensor.*"), expected)


def test_file_reports_match_decoded_images(spark, awkward):
    rows_by_path = {
        row["path"]: row for row in brute_force.read_rows(awkward, "image_files")
    }
    files_df = read_table(spark, awkward, "image_files").distinct()
    decoded = {
        image.origin: np.frombuffer(image.data, np.uint8).reshape(image[1:4])
        for [image] in files.scan_images(files_df, "drop").select("image").collect()
    }
    labels = {
        path: int(match[1])
        for path in decoded
        if (match := re.fullmatch(r".+/([0-9]{3})_[0-9]{4}\.jpg", path))
    }
    valid_paths = {path for path, label in labels.items() if 1 <= label <= 257}

    verdicts = file_queries.validate_image_folders(spark, awkward).collect()
    assert sorted(row.path for row in verdicts) == sorted(rows_by_path)
    assert {row.path for row in verdicts if row.verdict == "ok"} == valid_paths

    expected = []
    for path in valid_paths:
        if (split := path.split("/")[2]) in ("train", "valid", "test"):
            tensor = brute_force.stretch(decoded[path], 224) - np.array(
                [104.0, 117.0, 123.0]
            )
            means = [
                *tensor.mean(axis=(0, 1)),
                tensor[:112].mean(),
                tensor[:, :112].mean(),
            ]
            expected.append((path, split, labels[path], [3, 224, 224], *means))
    assert_rows(file_queries.load_dataset(spark, awkward), expected)

    sizes = {}
    for path, pixels in decoded.items():
        sizes.setdefault(
            (rows_by_path[path]["collection"], "png", pixels.shape[2]), []
        ).append(rows_by_path[path]["length"])
    profile = [
        (*key, len(group), sum(group), 3, 4, 4 / 3, len(group))
        for key, group in sizes.items()
    ]
    assert_rows(file_queries.image_shape_profile(spark, awkward), profile)


def test_resized_images_match_brute_force(spark, awkward):
    rows = brute_force.read_images(awkward, usable=False)
    resized = {
        image_id: brute_force.stretch(pixels, 224) for image_id, _, pixels in rows
    }
    expected = [
        (
            image_id,
            hashlib.md5(pixels.tobytes()).hexdigest(),
            *pixels.sum(axis=(0, 1)).tolist(),
        )
        for image_id, pixels in resized.items()
    ]
    assert_rows(image_queries.resize_images(spark, awkward), expected)


def test_invalid_images_yield_null_tensors(spark, awkward):
    tensors = images.network_inputs(
        read_table(spark, awkward, "decoded_images"), size=2
    ).collect()
    valid_ids = {
        image_id for image_id, _, _ in brute_force.read_images(awkward, usable=False)
    }
    assert {row.image_id for row in tensors if row.tensor is not None} == valid_ids


def test_prepare_splits_preserves_all_files_and_is_idempotent(spark, tmp_path):
    contents = {
        f"{top_dir}/{path}": data
        for top_dir in "ab"
        for path, data in pictures.build_class_files(pictures.make_examples(10)).items()
    }
    root = pictures.write_tree(
        tmp_path / "archive", contents | {"a/readme.txt": b"not in a class folder"}
    )
    target = tmp_path / "splits"
    first_run_rows = datasets.prepare_splits(
        spark, root, str(target), valid=3, test=4
    ).collect()
    # Simulate the partial output of an interrupted write.
    pictures.write_tree(target, {"v000002/split=train/part-0.parquet": b"cut off"})
    assert_rows(
        splits.read_splits(spark, str(target), datasets.STORED_FILE_SCHEMA),
        first_run_rows,
    )

    assert_rows(
        datasets.prepare_splits(spark, root, str(target), valid=3, test=4),
        first_run_rows,
    )
    assert {row.path: row.content for row in first_run_rows} == {
        f"archive/{path}": data for path, data in contents.items()
    }
    assert [
        read_files(spark, f"{target}/{name}").count()
        for name in ("train", "valid", "test")
    ] == [13, 3, 4]
    assert scan_files(spark, root).count() == 21


@pytest.mark.parametrize("limit_bytes", [session.JOIN_BROADCAST_LIMIT_BYTES, 0])
def test_large_tables_are_deduplicated_with_or_without_shuffle(
    spark, awkward, monkeypatch, limit_bytes
):
    monkeypatch.setattr(session, "JOIN_BROADCAST_LIMIT_BYTES", limit_bytes)
    monkeypatch.setattr(session, "cores", lambda spark: 2)
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        scan_df = read_table(spark, awkward, "image_files").filter(
            col("collection") != "_d"
        )
        deduplicated_df = deduplicate_scan(scan_df, "path")
        assert_rows(deduplicated_df, scan_df.distinct().collect())
        assert (
            "Exchange hashpartitioning"
            in deduplicated_df._jdf.queryExecution().toString()
        ) == (limit_bytes == 0)
