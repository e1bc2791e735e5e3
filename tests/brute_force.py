"""Naive single-machine reference implementations of the library's numerical code, written independently of it.

Feature maps use the NCHW layout (image, channel, row, column), and each output position is computed separately.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq


def to_three_channels(image: np.ndarray) -> np.ndarray:
    pixels = image.astype(np.int64)
    if pixels.shape[2] == 4:
        return (2 * pixels[:, :, :3] * pixels[:, :, 3:] + 255) // 510
    return np.broadcast_to(pixels, (*pixels.shape[:2], 3))


def stretch(image: np.ndarray, size: int) -> np.ndarray:
    """Resize an image by upsampling to a common multiple of the source and target sizes, then averaging blocks."""
    height, width, _ = image.shape
    row_sums = (
        np.repeat(to_three_channels(image), size, axis=0)
        .reshape(size, height, width, 3)
        .sum(axis=1)
    )
    block_sums = (
        np.repeat(row_sums, size, axis=1).reshape(size, size, width, 3).sum(axis=2)
    )
    return ((2 * block_sums + height * width) // (2 * height * width)).astype(np.uint8)


def inputs(network, images) -> np.ndarray:
    resized = np.array([stretch(image, network.image_size) for image in images], float)
    return ((resized - network.mean) / network.deviation).transpose(0, 3, 1, 2)


def _windows(layer, output_size: int):
    for row in range(output_size):
        for column in range(output_size):
            top = row * layer.stride
            left = column * layer.stride
            yield np.s_[:, :, row, column], np.s_[
                :, :, top : top + layer.kernel, left : left + layer.kernel
            ]


def _pad_feature_maps(feature_maps: np.ndarray, pad: int) -> np.ndarray:
    return np.pad(feature_maps, [(0, 0), (0, 0), (pad, pad), (pad, pad)])


def compute_layer_outputs(
    network, weights, feature_maps: np.ndarray
) -> list[np.ndarray]:
    """Run a forward pass without dropout and return the input followed by each layer's output."""
    outputs = [feature_maps]
    for layer in network.layers:
        layer_input = result = outputs[-1]
        weight = weights.get((layer.name, "weight"))
        bias = weights.get((layer.name, "bias"))
        if layer.kind == "conv":
            padded = _pad_feature_maps(layer_input, layer.pad)
            output_size = (padded.shape[2] - layer.kernel) // layer.stride + 1
            result = np.empty((len(layer_input), layer.n_out, output_size, output_size))
            for position, window in _windows(layer, output_size):
                result[position] = (
                    np.tensordot(padded[window], weight, ([1, 2, 3], [1, 2, 3])) + bias
                )
        elif layer.kind == "maxpool":
            output_size = (
                math.ceil(max(0, layer_input.shape[2] - layer.kernel) / layer.stride)
                + 1
            )
            result = np.empty((*layer_input.shape[:2], output_size, output_size))
            for position, window in _windows(layer, output_size):
                result[position] = layer_input[window].max(axis=(2, 3))
        elif layer.kind == "linear":
            result = layer_input @ weight.T + bias
        elif layer.kind == "relu":
            result = np.where(layer_input > 0, layer_input, 0)
        elif layer.kind == "flatten":
            result = layer_input.reshape(len(layer_input), -1)
        elif layer.kind == "logsoftmax":
            result = layer_input - np.logaddexp.reduce(
                layer_input, axis=1, keepdims=True
            )
        outputs.append(result)
    return outputs


def output(network, weights, rows) -> np.ndarray:
    return compute_layer_outputs(
        network, weights, inputs(network, [image for _, _, image in rows])
    )[-1]


def evaluate(network, weights, rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the prediction, label rank and loss for each (id, label, image) row."""
    log_probs = output(network, weights, rows)
    labels = np.array([label for _, label, _ in rows])
    ranking = np.argsort(-log_probs, axis=1, kind="stable") + 1
    return (
        ranking[:, 0],
        (ranking == labels[:, None]).argmax(axis=1) + 1,
        -log_probs[range(len(rows)), labels - 1],
    )


def compute_loss_and_gradient(network, weights, rows) -> tuple[float, dict]:
    """Return the mean loss and its gradient with respect to each parameter."""
    outputs = compute_layer_outputs(
        network, weights, inputs(network, [image for _, _, image in rows])
    )
    one_hot = np.eye(outputs[-1].shape[1])[[label - 1 for _, label, _ in rows]]
    delta = (np.exp(outputs[-1]) - one_hot) / len(rows)
    gradients = {}
    for layer, layer_input in reversed(list(zip(network.layers[:-1], outputs))):
        weight = weights.get((layer.name, "weight"))
        if layer.kind == "conv":
            padded = _pad_feature_maps(layer_input, layer.pad)
            grad_input = np.zeros_like(padded)
            grad_weight = np.zeros_like(weight)
            for position, window in _windows(layer, delta.shape[2]):
                grad_weight += np.tensordot(delta[position], padded[window], (0, 0))
                grad_input[window] += np.tensordot(delta[position], weight, 1)
            gradients[layer.name, "weight"], gradients[layer.name, "bias"] = (
                grad_weight,
                delta.sum(axis=(0, 2, 3)),
            )
            unpadded = slice(layer.pad, layer.pad + layer_input.shape[2])
            delta = grad_input[:, :, unpadded, unpadded]
        elif layer.kind == "maxpool":
            grad_input = np.zeros_like(layer_input)
            for position, window in _windows(layer, delta.shape[2]):
                flat = layer_input[window].reshape(*layer_input.shape[:2], -1)
                argmax_mask = np.eye(flat.shape[2])[flat.argmax(axis=2)].reshape(
                    layer_input[window].shape
                )
                grad_input[window] += argmax_mask * delta[position][:, :, None, None]
            delta = grad_input
        elif layer.kind == "linear":
            gradients[layer.name, "weight"], gradients[layer.name, "bias"] = (
                delta.T @ layer_input,
                delta.sum(axis=0),
            )
            delta = delta @ weight
        elif layer.kind == "relu":
            delta = np.where(layer_input > 0, delta, 0)
        elif layer.kind == "flatten":
            delta = delta.reshape(layer_input.shape)
    return float(-(outputs[-1] * one_hot).sum() / len(rows)), gradients


@dataclass
class Update:
    epoch: int
    iteration: int
    images: int
    rate: float
    loss: float
    weights: dict
    velocity: dict


def train(
    network, weights, rows, sgd, batch_size, epochs, velocity=None, iteration=0
) -> list[Update]:
    updates = []
    for epoch in epochs:
        shuffled = sorted(
            rows,
            key=lambda row: hashlib.md5(
                f"123:epoch{epoch}:{row[0]}".encode()
            ).hexdigest(),
        )
        for batch in (
            shuffled[start : start + batch_size]
            for start in range(0, len(shuffled), batch_size)
        ):
            loss, gradients = compute_loss_and_gradient(network, weights, batch)
            lr = (
                sgd.learning_rate
                * 0.1 ** math.floor((epoch - 1) / 20)
                / (1 + iteration * sgd.learning_rate_decay)
            )
            step = {
                name: gradients[name] + sgd.weight_decay * weights[name]
                for name in gradients
            }
            if velocity:
                velocity = {
                    name: sgd.momentum * velocity[name]
                    + (1 - sgd.dampening) * step[name]
                    for name in step
                }
            else:
                velocity = step
            if sgd.nesterov:
                step = {
                    name: step[name] + sgd.momentum * velocity[name] for name in step
                }
            elif sgd.momentum:
                step = velocity
            weights, iteration = {
                name: weights[name] - lr * step[name] for name in step
            }, iteration + 1
            updates.append(
                Update(epoch, iteration, len(batch), lr, loss, weights, velocity)
            )
    return updates


def compute_norm(weights, origin=None) -> float:
    return math.sqrt(
        sum(
            ((values - (origin[name] if origin else 0)) ** 2).sum()
            for name, values in weights.items()
        )
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_weights(data_dir: str, model: str, kind: str = "model") -> dict:
    chunks = pq.read_table(
        f"{data_dir}/saved_weights.parquet",
        filters=[("model", "=", model), ("kind", "=", kind)],
    )
    return assemble_chunks(chunks.to_pylist())


def assemble_chunks(rows) -> dict:
    values, shapes = {}, {}
    for row in sorted(rows, key=lambda row: row["chunk"]):
        values.setdefault((row["layer"], row["param"]), []).extend(row["vals"])
        shapes[row["layer"], row["param"]] = row["shape"]
    return {name: np.reshape(flat, shapes[name]) for name, flat in values.items()}


def read_images(
    data_dir: str, split: str | None = None, usable: bool = True
) -> list[tuple[int, int, np.ndarray]]:
    """Return well-formed images from one or all splits as (id, label, image) rows, deduplicated by ID.

    If ``usable`` is true, also require a valid label.
    """
    rows_by_id = {}
    for row in read_rows(data_dir, "decoded_images"):
        image = row["image"] or {}
        shape = [image.get(name) or 0 for name in ("height", "width", "nchannels")]
        is_valid = (
            min(shape) > 0
            and shape[2] in (1, 3, 4)
            and len(image["data"] or b"") == math.prod(shape)
        )
        if (
            is_valid
            and split in (None, row["split"])
            and (not usable or 1 <= (row["label"] or 0) <= 257)
        ):
            pixels = np.frombuffer(image["data"], np.uint8).reshape(shape)
            rows_by_id[row["image_id"]] = (row["image_id"], row["label"], pixels)
    return list(rows_by_id.values())
