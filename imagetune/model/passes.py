"""Forward and backward passes over a task's local batch of images."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from imagetune.model import layers
from imagetune.model.network import Layer, Network, ParameterName

ParameterArrays = Mapping[ParameterName, np.ndarray]

# Maximum number of elements in a layer's output during inference, unless a single image needs more.
_LAYER_VALUES = 1 << 22


class FactoredGradient(NamedTuple):
    """A dense layer's weight gradient factored as ``deltas.T @ inputs``. Each factor has one row per image."""

    deltas: np.ndarray
    inputs: np.ndarray


def preprocess_images(
    network: Network, images: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Cast resized 8-bit NHWC images to ``dtype`` and normalise each channel."""
    batch_size, size = len(images), network.image_size
    rows = images.reshape(batch_size, size, 3 * size).astype(dtype)
    rows -= np.tile(np.asarray(network.mean, dtype), size)
    rows /= np.tile(np.asarray(network.deviation, dtype), size)
    return rows.reshape(batch_size, size, size, 3)


def flatten_channels_first(maps: np.ndarray) -> np.ndarray:
    """Flatten feature maps to one row per image, in (channel, height, width) order."""
    return np.moveaxis(maps, -1, 1).reshape(len(maps), np.prod(maps.shape[1:]))


def forward(
    network: Network,
    params: ParameterArrays,
    maps: np.ndarray,
    dropout: Mapping[str, np.ndarray] | None = None,
) -> Iterator[tuple[Layer, np.ndarray]]:
    """Yield each layer with its output. To enable dropout, pass the scale for every dropout layer, keyed by name.

    To save memory, a ReLU that directly follows a convolution, dense or pooling layer overwrites its output in place.
    """
    return _forward_layers(network.layers, params, maps, dropout)


def _forward_layers(
    layer_defs: Sequence[Layer],
    params: ParameterArrays,
    maps: np.ndarray,
    dropout: Mapping[str, np.ndarray] | None = None,
) -> Iterator[tuple[Layer, np.ndarray]]:
    for index, layer in enumerate(layer_defs):
        match layer.kind:
            case "conv":
                weight = params[layer.name, "weight"]
                bias = params[layer.name, "bias"]
                maps = layers.convolve(maps, weight, bias, layer.stride, layer.pad)
            case "linear":
                maps = layers.linear(
                    maps, params[layer.name, "weight"], params[layer.name, "bias"]
                )
            case "relu":
                in_place = index > 0 and layer_defs[index - 1].kind in (
                    "conv",
                    "linear",
                    "maxpool",
                )
                maps = maps.clip(0, np.inf, out=maps if in_place else None)
            case "maxpool":
                maps = layers.max_pool(maps, layer.kernel, layer.stride)
            case "flatten":
                maps = flatten_channels_first(maps)
            case "dropout" if dropout:
                maps = maps * dropout[layer.name]
            case "logsoftmax":
                maps = layers.log_softmax(maps)
        yield layer, maps


def _move_pooling_before_relu(network: Network) -> Network:
    """Move max pooling before the preceding ReLU to shrink the ReLU's input. Outputs and gradients are unchanged."""
    layer_defs = list(network.layers)
    for index in range(len(layer_defs) - 1):
        if (layer_defs[index].kind, layer_defs[index + 1].kind) == ("relu", "maxpool"):
            layer_defs[index], layer_defs[index + 1] = (
                layer_defs[index + 1],
                layer_defs[index],
            )
    return replace(network, layers=tuple(layer_defs))


def output(network: Network, params: ParameterArrays, maps: np.ndarray) -> np.ndarray:
    """Run inference without dropout and return the last layer's output, flattened to one row per image."""
    network = _move_pooling_before_relu(network)
    sizes = [math.prod(shape) for shape in network.output_shapes()]
    return flatten_channels_first(
        _forward_in_micro_batches(network.layers, sizes, params, maps)
    )


def _forward_in_micro_batches(
    layer_defs: Sequence[Layer],
    sizes: Sequence[int],
    params: ParameterArrays,
    maps: np.ndarray,
) -> np.ndarray:
    """Run layers with large outputs in micro-batches. Later layers, which hold most weights, use the full batch."""
    oversized = [
        layer_no
        for layer_no, size in enumerate(sizes, 1)
        if size * len(maps) > _LAYER_VALUES
    ]
    if oversized and len(maps) > 1:
        split = oversized[-1] + 1
        halves = [
            _forward_in_micro_batches(layer_defs[:split], sizes[:split], params, half)
            for half in np.array_split(maps, 2)
        ]
        layer_defs, maps = layer_defs[split:], np.concatenate(halves)
    for _, maps in _forward_layers(layer_defs, params, maps):
        pass
    return maps


def loss_and_gradient(
    network: Network,
    params: ParameterArrays,
    maps: np.ndarray,
    labels: np.ndarray,
    dropout_keys: np.ndarray | None = None,
) -> tuple[float, dict[ParameterName, np.ndarray | FactoredGradient]]:
    """Return the summed negative log-likelihood loss and its gradient. Labels are 1-based."""
    network = _move_pooling_before_relu(network)
    dropout = (
        None
        if dropout_keys is None
        else _sample_dropout_scales(network, dropout_keys, maps.dtype)
    )
    activations = _collect_activations(network, params, maps, dropout)
    label_indices = np.arange(len(labels)), labels - 1
    loss = -float(activations[-1][label_indices].sum(dtype=np.float64))
    delta = np.zeros_like(activations[-1])
    delta[label_indices] = -1
    grads = {}
    for index, layer in reversed(list(enumerate(network.layers))):
        outputs = activations.pop()
        inputs = activations[-1]
        weight_key = (layer.name, "weight")
        if layer.parameter_shapes:
            grads[layer.name, "bias"] = layers.bias_gradient(delta)
            if weight_key == next(iter(network.parameters)):
                grads[weight_key] = _weight_gradient(layer, inputs, delta)
                break
        match layer.kind:
            case "conv":
                weight = params[weight_key]
                grads[weight_key], delta = layers.convolution_gradients(
                    inputs, delta, weight, layer.stride, layer.pad
                )
            case "linear":
                grads[weight_key], delta = FactoredGradient(
                    delta, inputs
                ), layers.linear_input_gradient(delta, params[weight_key])
            case "relu":
                delta *= outputs > 0
            case "maxpool":
                delta = layers.max_pool_gradient(
                    inputs, outputs, delta, layer.kernel, layer.stride
                )
            case "flatten":
                delta = np.moveaxis(
                    delta.reshape(len(inputs), -1, *inputs.shape[1:3]), 1, -1
                )
            case "dropout" if dropout:
                delta *= dropout[layer.name]
            case "logsoftmax":
                delta -= np.exp(outputs) * delta.sum(axis=1, keepdims=True)
    return loss, grads


def _collect_activations(
    network: Network,
    params: ParameterArrays,
    maps: np.ndarray,
    dropout: Mapping[str, np.ndarray] | None,
) -> list[np.ndarray]:
    """Return the input and each layer's output for use in the backward pass.

    For a convolution followed by max pooling with stride equal to kernel size, only a mask of the maxima is needed.
    """
    activations, previous_kind = [maps], None
    for layer, outputs in forward(network, params, maps, dropout):
        if (previous_kind, layer.kind) == (
            "conv",
            "maxpool",
        ) and layer.kernel == layer.stride:
            activations[-1] = layers.mark_maxima(activations[-1], outputs, layer.kernel)
        activations.append(outputs)
        previous_kind = layer.kind
    return activations


def _sample_dropout_scales(
    network: Network, keys: np.ndarray, dtype: np.dtype
) -> dict[str, np.ndarray]:
    """Sample dropout scales once for both passes, since seeding a generator for each image is slow."""
    return {
        layer.name: layers.dropout_scale(
            keys, index, np.empty((0, *shape), dtype), layer.drop_rate
        )
        for index, (layer, shape) in enumerate(
            zip(network.layers, network.output_shapes())
        )
        if layer.kind == "dropout"
    }


def _weight_gradient(
    layer: Layer, inputs: np.ndarray, delta: np.ndarray
) -> np.ndarray | FactoredGradient:
    if layer.kind == "conv":
        return layers.convolution_weight_gradient(
            inputs, delta, layer.kernel, layer.stride, layer.pad
        )
    return FactoredGradient(delta, inputs)
