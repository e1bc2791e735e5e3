"""Tests for inference with saved models, checked against a brute-force reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest

from imagetune import session
from imagetune.jobs import scoring
from imagetune.model.network import Layer, Network
from imagetune.operators import evaluation, files, gradients, inference, metrics
from imagetune.plans import inputs, models
from imagetune.sources import snapshots, storage
from tests import brute_force, pictures
from tests.comparing import assert_arrays, assert_rows


@pytest.fixture(scope="module")
def slim(spark, tiny_tables):
    return inputs.network(spark, tiny_tables, "vgg16_slim")


@pytest.fixture(params=["tiny_tables", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def evaluate_reference(network, folder, model_name, split):
    return brute_force.evaluate(
        network,
        brute_force.read_weights(folder, model_name),
        brute_force.read_images(folder, split),
    )


def test_extract_features_matches_reference(spark, folder, slim):
    rows = brute_force.read_images(folder, usable=False)
    features = brute_force.output(
        slim.up_to("flatten"), brute_force.read_weights(folder, "slim_pretrained"), rows
    )
    assert_rows(
        models.extract_features(spark, folder),
        [(row[0], vector.tolist()) for row, vector in zip(rows, features)],
    )


def test_classify_matches_reference(spark, folder, slim):
    rows = brute_force.read_images(folder, usable=False)
    expected = []
    for row, log_probs in zip(
        rows,
        brute_force.output(slim, brute_force.read_weights(folder, "slim_epoch2"), rows),
    ):
        top5 = np.argsort(-log_probs, kind="stable")[:5]
        expected.append(
            (
                row[0],
                int(top5[0]) + 1,
                (top5 + 1).tolist(),
                np.exp(log_probs[top5]).tolist(),
            )
        )
    assert_rows(models.classify(spark, folder), expected)


def test_deep_network_gradient_matches_reference(spark, tables, slim):
    rows = brute_force.read_images(tables, "train")
    loss, gradient = brute_force.compute_loss_and_gradient(
        slim, brute_force.read_weights(tables, "slim_epoch1"), rows
    )
    expected = [
        (
            *name,
            len(rows),
            loss,
            values.size,
            np.linalg.norm(values),
            values.ravel() @ np.arange(1.0, values.size + 1),
        )
        for name, values in gradient.items()
    ]
    assert_rows(models.batch_gradient(spark, tables), expected)


@pytest.mark.parametrize(("partitions", "count"), [(1, 90), (12, 9), (2, 0)])
def test_batch_gradient_is_independent_of_partitioning_and_sharding(
    spark, monkeypatch, partitions, count
):
    """With few images per task, the wide layer's partial gradients are shuffled in factored form."""
    monkeypatch.setattr(gradients, "SHARD_CHUNKS", 1)
    model = pictures.random_model(pictures.small_network(hidden_units=110))
    rows = pictures.make_examples(count)
    gradient_df = gradients.batch_gradient(
        pictures.create_images_df(spark, rows).repartition(partitions), model
    )
    expected = (
        brute_force.compute_loss_and_gradient(
            model.network, model.weights.arrays, rows
        )[1]
        if rows
        else {}
    )
    assert_arrays(brute_force.assemble_chunks(gradient_df.collect()), expected)


def test_dead_unit_report_matches_reference(spark, folder, slim):
    batch = brute_force.inputs(
        slim,
        [
            image
            for _, _, image in brute_force.read_images(folder, "valid", usable=False)
        ],
    )
    outputs = brute_force.compute_layer_outputs(
        slim, brute_force.read_weights(folder, "slim_epoch2"), batch
    )
    expected = [
        (
            layer.name,
            unit,
            values.size,
            int((values > 0).sum()),
            values.mean(),
            values.max(),
            not values.any(),
        )
        for layer, output in zip(slim.layers, outputs[1:])
        if layer.kind == "relu"
        for unit, values in enumerate(output.swapaxes(0, 1))
    ]
    assert_rows(models.dead_unit_report(spark, folder), expected)


def test_selects_best_snapshot_per_network(spark, tables):
    expected = []
    for name, prefix, epochs in (
        ("vgg16_slim", "slim", (1, 2, 3)),
        ("cnn_small", "small", (1, 2)),
    ):
        results = []
        for epoch in epochs:
            _, ranks, losses = evaluate_reference(
                inputs.network(spark, tables, name),
                tables,
                f"{prefix}_epoch{epoch}",
                "valid",
            )
            counts = len(ranks), int((ranks == 1).sum()), int((ranks <= 5).sum())
            results.append((f"{prefix}_epoch{epoch}", name, *counts, losses.mean()))
        expected += [
            (*result, result is max(results, key=lambda row: row[3:5]))
            for result in results
        ]
    assert_rows(models.select_best_snapshot(spark, tables), expected)


def test_snapshot_comparison_and_accuracy_on_test_split(spark, tables, slim):
    labels = np.array(
        [label for _, label, _ in brute_force.read_images(tables, "test")]
    )
    (old_preds, _, old_losses), (new_preds, ranks, new_losses) = (
        evaluate_reference(slim, tables, f"slim_epoch{e}", "test") for e in (1, 2)
    )
    old_correct = old_preds == labels
    new_correct = new_preds == labels
    cases = [
        labels > 0,
        old_correct & new_correct,
        ~old_correct & new_correct,
        old_correct & ~new_correct,
        ~old_correct & ~new_correct,
        old_preds != new_preds,
    ]
    expected = [
        (
            label,
            *(int(case[mask].sum()) for case in cases),
            old_losses[mask].mean(),
            new_losses[mask].mean(),
        )
        for label, mask in ((label, labels == label) for label in set(labels.tolist()))
    ]
    assert_rows(models.compare_snapshots(spark, tables), expected)
    accuracies = [
        (f"Top{k}Accuracy", int((ranks <= k).sum()), len(ranks), (ranks <= k).mean())
        for k in (1, 5)
    ]
    assert_rows(models.evaluate(spark, tables), accuracies)


def test_sampled_accuracy_uses_all_rows_of_small_split(spark, folder, slim):
    ranks_by_split = {
        split: evaluate_reference(slim, folder, "slim_epoch2", split)[1]
        for split in ("train", "valid", "test")
    }
    expected = [
        (split, len(ranks), len(ranks), (ranks == 1).mean(), (ranks <= 5).mean())
        for split, ranks in ranks_by_split.items()
    ]
    assert_rows(models.sampled_accuracy_estimate(spark, folder), expected)


def test_sampled_accuracy_is_within_tolerance_for_large_split(spark):
    model = pictures.random_model(pictures.small_network())
    rows = pictures.make_examples(2500)
    images_df = pictures.create_images_df(spark, rows + rows[:900]).selectExpr(
        "*", "'all' AS split"
    )
    [estimate] = evaluation.estimate_accuracy(images_df, model, "id", "split").collect()
    assert (estimate.population, estimate.sample_size) == (2500, 1000)
    ranks = brute_force.evaluate(model.network, model.weights.arrays, rows)[1]
    assert estimate.top5_estimate == pytest.approx((ranks <= 5).mean(), abs=0.05)


def test_image_file_predictions_and_accuracy_match_reference(spark, tiny_tables, slim):
    inspected = files.inspect_files(
        inputs.files(spark, tiny_tables), None, "quarantine"
    ).collect()
    decoded = [row for row in inspected if row.image]
    rows = [
        (
            row.path,
            row.label,
            np.frombuffer(row.image.data, np.uint8).reshape(row.image[1:4]),
        )
        for row in decoded
    ]
    log_probs = brute_force.output(
        slim, brute_force.read_weights(tiny_tables, "slim_epoch2"), rows
    )
    predictions = [
        (*row[:2], int(scores.argmax()) + 1, math.exp(scores.max()))
        for row, scores in zip(rows, log_probs)
    ]
    assert_rows(models.predict_folder(spark, tiny_tables), predictions, tolerance=1e-3)

    labeled = [
        (row, scores)
        for row, scores in zip(decoded, log_probs)
        if 1 <= (row.label or 0) <= 257
    ]
    ranks = {
        row.path: 1 + int((scores > scores[row.label - 1]).sum())
        for row, scores in labeled
    }
    groups = {}
    for row in inspected:
        if (split := row.path.split("/")[2]) in ("valid", "test"):
            rank = ranks.get(row.path, math.inf)
            counts = groups.setdefault((row.collection, split), Counter())
            counts.update(
                total=int(rank < math.inf),
                rejected=int(rank == math.inf),
                top1=int(rank == 1),
                top5=int(rank <= 5),
            )
    assert_rows(
        models.accuracy_by_collection(spark, tiny_tables),
        [(*key, *group_counts.values()) for key, group_counts in groups.items()],
    )

    test_counts = sum(
        (counts for (_, split), counts in groups.items() if split == "test"), Counter()
    )
    accuracies = [
        (
            f"Top{k}Accuracy",
            test_counts[f"top{k}"],
            test_counts["total"],
            test_counts[f"top{k}"] / test_counts["total"],
        )
        for k in (1, 5)
    ]
    assert_rows(models.evaluate_saved_model(spark, tiny_tables), accuracies)


def test_evaluate_folder_reports_accuracy_and_validates_input(spark, tmp_path):
    model = pictures.random_model(pictures.small_network())
    rows = pictures.make_examples(11)
    snapshot = snapshots.save_model(spark, model, str(tmp_path / "model"))
    root = pictures.write_tree(
        tmp_path / "test", pictures.build_class_files(rows) | {"notes.txt": b"stray"}
    )
    ranks = brute_force.evaluate(model.network, model.weights.arrays, rows)[1]
    expected = [
        (f"Top{k}Accuracy", int((ranks <= k).sum()), 11, (ranks <= k).mean())
        for k in (1, 5)
    ]
    assert_rows(
        scoring.evaluate_folder(
            spark, root, snapshot, batch_size=4, on_error="quarantine"
        ),
        expected,
    )
    with pytest.raises(Exception, match="misnamed file test/notes.txt"):
        scoring.evaluate_folder(spark, root, snapshot)
    with pytest.raises(ValueError, match="does not fit image size 20"):
        scoring.evaluate_folder(spark, root, snapshot, image_size=20)


def test_prediction_rerun_overwrites_only_rows_of_same_model(spark, tmp_path):
    model = pictures.random_model(pictures.small_network())
    target = str(tmp_path / "predictions")
    small_dir, large_dir = (
        pictures.write_tree(
            tmp_path / str(n), pictures.build_class_files(pictures.make_examples(n))
        )
        for n in (2, 5)
    )
    for source, name in ((large_dir, "a"), (large_dir, "b"), (small_dir, "a")):
        scoring.predict_folder(spark, source, model, name, target)
    stored = [
        storage.read_published(
            spark, f"{target}/model-{name}", "model string"
        ).collect()
        for name in "ab"
    ]
    assert [[row.model for row in rows] for rows in stored] == [["a"] * 2, ["b"] * 5]


def test_ties_resolve_to_lower_class_index(spark):
    scores_df = session.create_local_df(
        spark,
        [(label, [7.0] * 10) for label in (1, 5, 6)],
        "label int, log_probs array<double>",
    )
    evaluated_df = metrics.evaluate_scores(scores_df)
    assert_rows(
        metrics.top_k_accuracy(evaluated_df),
        [("Top1Accuracy", 1, 3, 1 / 3), ("Top5Accuracy", 2, 3, 2 / 3)],
    )
    assert_rows(metrics.nll_loss(evaluated_df), [(3, 0, math.log(10))])
    assert_rows(
        metrics.top1_accuracy(evaluated_df.limit(0)), [("Top1Accuracy", 0, 0, None)]
    )


@pytest.mark.parametrize(
    "row",
    [
        (0, [1.0]),
        (2, [1.0]),
        (None, [1.0]),
        (1, [math.nan]),
        (1, [1.0, None]),
        (1, None),
    ],
)
def test_invalid_label_or_score_raises_by_default(spark, row):
    scores_df = session.create_local_df(
        spark, [row], "label int, log_probs array<double>"
    )
    with pytest.raises(Exception, match="Cannot judge label"):
        metrics.top_k_accuracy(metrics.evaluate_scores(scores_df)).collect()


@pytest.mark.parametrize("count", [1, 6, 100])
def test_batch_size_bounds_output_memory_regardless_of_model_count(count):
    layers = (
        Layer("flatten", "flatten"),
        Layer("classes", "linear", 48, 257),
        Layer("loss", "logsoftmax"),
    )
    batch_size = inference.choose_batch_size([Network("linear", 4, layers)] * count)
    assert batch_size * count * 257 * np.dtype(float).itemsize <= 2 << 20
