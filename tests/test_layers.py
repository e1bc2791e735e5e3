"""Tests for the numerical code run in tasks, checked against hand-computed values, brute force and finite differences."""

from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from imagetune.functions import pixels
from imagetune.model import layers, narrow, passes, winograd
from imagetune.model.network import Layer, Network, find_network, build_vgg
from imagetune.model.sgd import SgdConfig
from imagetune.operators import inference
from imagetune.training.batches import BatchesPerEpoch, Schedule
from tests import brute_force, pictures

GRID = np.arange(1.0, 10.0).reshape(1, 3, 3, 1)


def to_dense_gradient(gradient):
    return {
        name: (
            grad.deltas.T @ grad.inputs
            if isinstance(grad, passes.FactoredGradient)
            else grad
        )
        for name, grad in gradient.items()
    }


def test_convolution_does_not_flip_kernel():
    result = layers.convolve(
        GRID, GRID.reshape(1, 1, 3, 3), np.zeros(1), stride=1, pad=1
    )
    assert result.reshape(3, 3).tolist() == [
        [94, 154, 106],
        [186, 285, 186],
        [106, 154, 94],
    ]


def test_max_pool_uses_ceil_mode_and_ignores_padding():
    assert layers.max_pool(GRID, 2, 2).ravel().tolist() == [5, 6, 8, 9]
    assert layers.max_pool(-GRID, 2, 2).ravel().tolist() == [-1, -3, -7, -9]


def test_max_pool_routes_gradient_to_first_maximum():
    inputs = np.array([0.0, 5, 5, 5]).reshape(1, 2, 2, 1)
    gradient = layers.max_pool_gradient(
        inputs, layers.max_pool(inputs, 2, 2), np.full((1, 1, 1, 1), 3.0), 2, 2
    )
    assert gradient.ravel().tolist() == [0, 3, 0, 0]


def test_float32_max_pool_distinguishes_close_values():
    inputs = np.array([1.0, 1.000005, 0, 0], np.float32).reshape(1, 2, 2, 1)
    gradient = layers.max_pool_gradient(
        inputs, layers.max_pool(inputs, 2, 2), np.ones((1, 1, 1, 1), np.float32), 2, 2
    )
    assert gradient.ravel().tolist() == [0, 1, 0, 0]


def test_log_softmax_is_stable_for_large_logits():
    result = layers.log_softmax(np.array([[5001.0, 5002.0, 5003.0]]))
    assert result[0] == pytest.approx([-2.407606, -1.407606, -0.407606], abs=1e-6)


def test_dropout_mask_is_deterministic_per_row_key_and_salt():
    keys = np.array([-5, 7, 9])
    inputs = np.zeros((3, 4000))
    scale = layers.dropout_scale(keys, 1, inputs, 0.25)
    assert set(scale.ravel()) == {0, 4 / 3}
    assert scale.mean() == pytest.approx(1, abs=0.03)
    assert (layers.dropout_scale(keys[1:2], 1, inputs[:1], 0.25) == scale[1]).all()
    assert (scale[0] != scale[1]).any() and (
        layers.dropout_scale(keys, 2, inputs, 0.25) != scale
    ).any()


@pytest.mark.parametrize(
    ("side", "width", "kernel", "stride", "pad", "pool"),
    [
        (5, 2, 3, 1, 1, 2),
        (8, 3, 3, 2, 0, 2),
        (9, 2, 5, 2, 2, 3),
        (4, 2, 1, 1, 1, 2),
        (40, 9, 3, 1, 1, 2),
        (30, 64, 3, 1, 1, 2),
    ],
)
def test_forward_and_backward_passes_match_reference(
    side, width, kernel, stride, pad, pool
):
    backbone = (
        Layer("first", "conv", 3, width, 3, 1, 1),
        Layer("relu", "relu"),
        Layer("second", "conv", width, width + 1, kernel, stride, pad),
        Layer("pool", "maxpool", kernel=pool, stride=2),
        Layer("flatten", "flatten"),
    )
    head = (
        Layer("classes", "linear", Network("trunk", side, backbone).output_values, 7),
        Layer("loss", "logsoftmax"),
    )
    network = Network("test", side, backbone + head, deviation=(64.0,) * 3)
    weights = pictures.random_model(network).weights.arrays
    rows = [(i, i + 1, pictures.random_image(side, side, seed=i)) for i in range(3)]
    inputs = passes.preprocess_images(
        network, np.array([image for _, _, image in rows]), np.dtype(float)
    )

    np.testing.assert_allclose(
        passes.output(network, weights, inputs),
        brute_force.output(network, weights, rows),
        atol=1e-10,
    )
    loss, gradient = passes.loss_and_gradient(
        network, weights, inputs, np.array([1, 2, 3])
    )
    expected_loss, expected = brute_force.compute_loss_and_gradient(
        network, weights, rows
    )
    assert loss / 3 == pytest.approx(expected_loss)
    for name, values in to_dense_gradient(gradient).items():
        np.testing.assert_allclose(values / 3, expected[name], atol=1e-10)


@pytest.mark.parametrize(
    ("count", "side"), [(9, 28), (2, 30), (1, 71), (0, 28), (6, 14)]
)
def test_float32_winograd_matches_float64_convolution(count, side):
    rng = np.random.default_rng(2)
    inputs, delta = (
        rng.normal(size=(count, side, side, channels)) for channels in (64, 65)
    )
    float64_args = inputs, delta, rng.normal(size=(65, 64, 3, 3)), rng.normal(size=65)
    float32_args = [values.astype(np.float32) for values in float64_args]
    assert winograd.pays_off(float32_args[0], 3, 1, 1) and not winograd.pays_off(
        inputs, 3, 1, 1
    )

    def run_conv_ops(inputs, delta, weight, bias):
        yield layers.convolve(inputs, weight, bias, 1, 1)
        yield layers.convolution_input_gradient(delta, weight, side, 1, 1)
        yield layers.convolution_weight_gradient(inputs, delta, 3, 1, 1)

    for actual, expected in zip(
        run_conv_ops(*float32_args), run_conv_ops(*float64_args)
    ):
        np.testing.assert_allclose(
            actual, expected, atol=1e-5 * np.abs(expected).max(initial=0)
        )


@pytest.mark.parametrize(
    ("count", "side"), [(3, 28), (2, 30), (1, 71), (0, 28), (6, 14), (41, 5)]
)
def test_wide_convolution_gradients_share_one_winograd_transform(
    monkeypatch, count, side
):
    rng = np.random.default_rng(6)
    transform_spy = Mock(wraps=winograd._transform)
    inputs, delta = (
        rng.normal(size=(count, side, side, channels)) for channels in (64, 65)
    )
    weight = rng.normal(size=(65, 64, 3, 3))
    monkeypatch.setattr(winograd, "_transform", transform_spy)
    results = layers.convolution_gradients(
        *(values.astype(np.float32) for values in (inputs, delta, weight)), 1, 1
    )
    transformed_size = sum(call.args[1].size for call in transform_spy.call_args_list)
    assert transformed_size == count * len(range(0, side, 4)) ** 2 * (36 * 65 + 16 * 64)
    weight_gradient = layers.convolution_weight_gradient(inputs, delta, 3, 1, 1)
    input_gradient = layers.convolution_input_gradient(delta, weight, side, 1, 1)
    for actual, expected in zip(
        results, (weight_gradient, input_gradient), strict=True
    ):
        np.testing.assert_allclose(
            actual, expected, atol=1e-5 * np.abs(expected).max(initial=0)
        )


@pytest.mark.parametrize(
    ("count", "side", "n_in", "n_out"),
    [(5, 36, 3, 8), (1, 9, 8, 32), (3, 2, 1, 1), (2, 1, 4, 2)],
)
def test_narrow_convolution_matches_general_path_without_copying_patches(
    monkeypatch, count, side, n_in, n_out
):
    rng = np.random.default_rng(3)
    inputs, delta = (
        rng.normal(size=(count, side, side, channels)) for channels in (n_in, n_out)
    )
    weight = rng.normal(size=(n_out, n_in, 3, 3))
    bias = rng.normal(size=n_out)

    def run_conv_ops():
        yield (convolved := layers.convolve(inputs, weight, bias, 1, 1))
        yield layers.bias_gradient(convolved)
        yield layers.convolve(inputs[:0], weight, bias, 1, 1)
        yield layers.convolution_input_gradient(delta, weight, side, 1, 1)
        yield layers.convolution_weight_gradient(inputs, delta, 3, 1, 1)

    with monkeypatch.context() as patcher:
        patcher.setattr(narrow, "pays_off", lambda *args: False)
        expected_results = list(run_conv_ops())
    monkeypatch.delattr(layers, "_patch_tiles")
    for actual, expected in zip(run_conv_ops(), expected_results, strict=True):
        np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_narrow_layers_preserve_batch_last_memory_layout():
    inputs = np.ones((16, 6, 6, 4), np.float32)
    weight = np.ones((4, 4, 3, 3), np.float32)
    convolved = layers.convolve(inputs, weight, np.ones(4, np.float32), 1, 1)
    pooled = layers.max_pool(convolved, 2, 2)
    delta = layers.max_pool_gradient(convolved, pooled, pooled, 2, 2)
    for result in (
        convolved,
        pooled,
        delta,
        layers.convolution_input_gradient(delta, weight, 6, 1, 1),
    ):
        assert result.transpose(1, 2, 3, 0).flags.c_contiguous


def test_scoring_splits_batch_only_for_layers_with_large_outputs(monkeypatch):
    network = pictures.small_network()
    convolve_spy = Mock(wraps=layers.convolve)
    weights = pictures.random_model(network).weights.arrays
    rows = [(i, 1, pictures.random_image(5, 5, seed=i)) for i in range(7)]
    inputs = passes.preprocess_images(
        network, np.array([image for _, _, image in rows]), np.dtype(float)
    )
    monkeypatch.setattr(passes, "_LAYER_VALUES", 220)
    monkeypatch.setattr(layers, "convolve", convolve_spy)
    result = passes.output(network, weights, inputs)
    np.testing.assert_allclose(
        result, brute_force.output(network, weights, rows), atol=1e-10
    )
    input_shapes = [call.args[0].shape[:2] for call in convolve_spy.call_args_list]
    assert input_shapes == [(2, 5), (2, 5), (4, 3), (2, 5), (1, 5), (3, 3)]
    assert inference.choose_batch_size([build_vgg()], scoring=True) == 32


def test_max_pool_runs_before_relu_without_changing_gradient(monkeypatch):
    network = pictures.small_network()
    pool_spy = Mock(wraps=layers.max_pool)
    weights = pictures.random_model(network).weights.arrays
    rows = [(i, i + 1, pictures.random_image(5, 5, seed=i)) for i in range(3)]
    inputs = passes.preprocess_images(
        network, np.array([image for _, _, image in rows]), np.dtype(float)
    )
    monkeypatch.setattr(layers, "max_pool", pool_spy)
    gradient = to_dense_gradient(
        passes.loss_and_gradient(network, weights, inputs, np.array([1, 2, 3]))[1]
    )
    assert [call.args[0].min() < 0 for call in pool_spy.call_args_list] == [True, True]
    for name, expected in brute_force.compute_loss_and_gradient(network, weights, rows)[
        1
    ].items():
        np.testing.assert_allclose(gradient[name] / 3, expected, atol=1e-10)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_caching_only_max_pool_masks_preserves_gradient(monkeypatch, dtype):
    network = pictures.small_network()
    pool_gradient_spy = Mock(wraps=layers.max_pool_gradient)
    weights = {
        name: values.astype(dtype)
        for name, values in pictures.random_model(network).weights.arrays.items()
    }
    random_and_constant_images = np.array(
        [pictures.random_image(5, 5), np.full((5, 5, 3), 200, np.uint8)]
    )
    batch = passes.preprocess_images(
        network, random_and_constant_images, np.dtype(dtype)
    ), np.array([1, 2])
    monkeypatch.setattr(layers, "max_pool_gradient", pool_gradient_spy)
    gradient = to_dense_gradient(passes.loss_and_gradient(network, weights, *batch)[1])
    assert [call.args[0].dtype for call in pool_gradient_spy.call_args_list] == [
        bool,
        bool,
    ]
    monkeypatch.setattr(layers, "mark_maxima", lambda inputs, pooled, kernel: inputs)
    np.testing.assert_equal(
        gradient,
        to_dense_gradient(passes.loss_and_gradient(network, weights, *batch)[1]),
    )


@pytest.mark.parametrize(("count", "blocks"), [(0, 3), (3, 3), (5, 1)])
def test_large_linear_layer_uses_blocked_matmul_for_small_batches(
    monkeypatch, count, blocks
):
    monkeypatch.setattr(layers, "_MANY_WEIGHTS", 100)
    rng = np.random.default_rng(4)
    inputs, delta, weight, bias = (
        rng.normal(size=shape) for shape in ((count, 7), (count, 19), (19, 7), 19)
    )
    assert len(layers._unit_blocks(count, weight)) == blocks
    np.testing.assert_allclose(
        layers.linear(inputs, weight, bias), inputs @ weight.T + bias, atol=1e-12
    )
    np.testing.assert_allclose(
        layers.linear_input_gradient(delta, weight), delta @ weight, atol=1e-12
    )


def test_dropout_mask_is_reused_in_backward_pass(monkeypatch):
    network = pictures.small_network(drop_rate=0.5)
    dropout_spy = Mock(wraps=layers.dropout_scale)
    monkeypatch.setattr(layers, "dropout_scale", dropout_spy)
    batch = np.ones((2, 5, 5, 3)), np.array([1, 2]), np.arange(2)
    passes.loss_and_gradient(
        network, pictures.random_model(network).weights.arrays, *batch
    )
    salts = [i for i, layer in enumerate(network.layers) if layer.kind == "dropout"]
    assert [call.args[1] for call in dropout_spy.call_args_list] == salts


@pytest.mark.parametrize("salt", [0, 34, 2**32 - 1])
def test_batched_dropout_seeding_matches_numpy_default_rng(monkeypatch, salt):
    boundary_keys = [0, 1, -1, 2**32 - 1, 2**32, -(2**32), 2**63 - 1, -(2**63)]
    keys = np.array(
        [*boundary_keys, *np.random.default_rng(5).integers(-(2**63), 2**63, 200)],
        np.int64,
    )
    samples = np.stack(
        [
            np.random.default_rng([key, salt]).random((3, 40))
            for key in keys.view(np.uint64)
        ]
    )
    monkeypatch.delattr(np.random, "default_rng")
    assert np.array_equal(
        layers.dropout_scale(keys, salt, samples, 0.3), (samples >= 0.3) / 0.7
    )


def test_gradient_with_dropout_matches_finite_differences():
    network = pictures.small_network(drop_rate=0.5)
    weights = pictures.random_model(network).weights.arrays
    rng = np.random.default_rng(1)
    batch = rng.normal(size=(4, 5, 5, 3)), np.array([1, 7, 3, 3]), np.arange(4)
    gradient = to_dense_gradient(passes.loss_and_gradient(network, weights, *batch)[1])
    assert gradient.keys() == weights.keys()
    for name, values in weights.items():
        perturbation = rng.normal(size=values.shape) * 1e-7
        loss_plus, loss_minus = (
            passes.loss_and_gradient(network, {**weights, name: values + d}, *batch)[0]
            for d in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient[name] * perturbation).sum(), rel=1e-5
        )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.integers(1, 60),
    st.integers(1, 60),
    st.sampled_from([1, 3, 4]),
    st.integers(1, 40),
    st.integers(0, 99),
)
def test_resize_matches_reference(height, width, channels, size, seed):
    image = pictures.random_image(height, width, channels, seed)
    assert (
        pixels.stretch([pixels.to_bgr(image)], size)[0]
        == brute_force.stretch(image, size)
    ).all()


@pytest.mark.parametrize(
    ("height", "width", "size"),
    [
        (300, 371, 224),
        (1500, 900, 7),
        (1, 70_000, 36),
        (127, 129, 224),
        (224, 224, 224),
    ],
)
def test_resize_large_images_matches_reference(height, width, size):
    for image in (
        pictures.random_image(height, width),
        np.full((height, width, 3), 255, np.uint8),
    ):
        assert (
            pixels.stretch([image], size)[0] == brute_force.stretch(image, size)
        ).all()


@pytest.mark.parametrize(
    ("height", "width", "size"), [(96, 96, 95), (95, 93, 96), (96, 95, 1), (1, 1, 36)]
)
def test_resize_small_images_matches_reference_without_splitting_channels(
    monkeypatch, height, width, size
):
    monkeypatch.delattr(pixels, "_stretch_into")
    for image in (
        pictures.random_image(height, width, 4)[:, :, :3],
        np.full((height, width, 3), 255, np.uint8),
    ):
        assert (
            pixels.stretch([image], size)[0] == brute_force.stretch(image, size)
        ).all()


def test_resize_rounds_half_up():
    grey_image = np.array([[[0], [1]]], np.uint8)
    assert pixels.stretch([pixels.to_bgr(grey_image)], 1).ravel().tolist() == [1, 1, 1]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"momentum": 0}, [0.95, 0.9, 0.85]),
        ({"momentum": 0.9}, [0.95, 0.855, 0.7195]),
        ({"momentum": 0.9, "dampening": 0.5}, [0.95, 0.88, 0.792]),
        ({"momentum": 0.8, "nesterov": True}, [0.91, 0.788, 0.6404]),
        ({"momentum": 0, "weight_decay": 0.1}, [0.94, 0.8806, 0.821794]),
    ],
)
def test_sgd_updates_with_constant_gradient(options, expected):
    weights, velocity = np.ones(1), None
    for expected_weight in expected:
        weights, velocity = SgdConfig(**options).update(
            weights, velocity, np.full(1, 0.5), 0.1
        )
        assert weights[0] == pytest.approx(expected_weight)


def test_learning_rate_decays_every_twenty_epochs():
    assert [SgdConfig().rate(epoch, 0) for epoch in (1, 20, 21, 41)] == pytest.approx(
        [0.1, 0.1, 0.01, 0.001]
    )
    assert SgdConfig(learning_rate_decay=0.5).rate(1, 2) == pytest.approx(0.05)


@pytest.mark.parametrize(
    "options",
    [
        {"nesterov": True, "momentum": 0},
        {"nesterov": True, "dampening": 0.1},
        {"learning_rate": -1},
        {"momentum": np.nan},
    ],
)
def test_sgd_config_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        SgdConfig(**options)


def test_batch_size_scales_with_dataset_size():
    assert [
        BatchesPerEpoch(4).size_for(num_images) for num_images in (0, 64, 65, 371)
    ] == [16, 16, 32, 96]


def test_even_ends_rebalances_small_final_batch():
    assert BatchesPerEpoch(16).size_for(529) == 48
    assert Schedule(BatchesPerEpoch(16)).edges(529)[-3:] == [480, 528, 529]
    assert Schedule(BatchesPerEpoch(16), even_ends=True).edges(529)[-3:] == [
        480,
        505,
        529,
    ]


def test_vgg16_matches_published_parameter_count():
    network = find_network("VGG16")
    assert (len(network.layers), network.n_values) == (40, 135_313_473)
    assert find_network("vgg16", class_num=1000).n_values == 138_357_544
    assert Network.from_dict(network.to_dict()) == network


def test_networks_are_validated_on_construction():
    assert build_vgg().with_image_size(193).image_size == 193
    with pytest.raises(ValueError, match="does not fit image size 192"):
        build_vgg().with_image_size(192)
    with pytest.raises(ValueError, match="Unknown model name"):
        find_network("vgg61")
    with pytest.raises(ValueError, match="does not fit"):
        Network("odd", 4, (Layer("mystery", "attention"),))
