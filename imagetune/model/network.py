"""Network definitions: an ordered list of named layers and the input they expect."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from imagetune.functions.pixels import CHANNEL_STDS, CHANNEL_MEANS
from imagetune.model.layers import pool_output_size

# Default network, number of classes and input image size for jobs.
DEFAULT_NETWORK = "vgg16"
DEFAULT_CLASS_NUM = 257
DEFAULT_IMAGE_SIZE = 224

# Output channels of each convolution, grouped by block, and width of the two hidden dense layers
# (Simonyan and Zisserman, 2015, configuration D).
VGG16_BLOCKS = ((64, 64), (128, 128), (256, 256, 256), (512, 512, 512), (512, 512, 512))
VGG16_HIDDEN_UNITS = 4096

ParameterName = tuple[str, str]


@dataclass(frozen=True)
class Layer:
    """A layer definition. ``n_in`` and ``n_out`` count channels or units; options unused by its ``kind`` are 0."""

    name: str
    kind: str
    n_in: int = 0
    n_out: int = 0
    kernel: int = 0
    stride: int = 0
    pad: int = 0
    drop_rate: float = 0.0

    @property
    def parameter_shapes(self) -> dict[str, tuple[int, ...]]:
        if self.kind == "conv":
            return {
                "weight": (self.n_out, self.n_in, self.kernel, self.kernel),
                "bias": (self.n_out,),
            }
        if self.kind == "linear":
            return {"weight": (self.n_out, self.n_in), "bias": (self.n_out,)}
        return {}

    def output_shape(self, input_shape: tuple[int, ...]) -> tuple[int, ...]:
        """Infer the output shape for a (size, size, channels) or (units,) input. Raises ValueError if incompatible."""
        match self.kind, input_shape:
            case "conv", (size, _, self.n_in) if size + 2 * self.pad >= self.kernel:
                size = (size + 2 * self.pad - self.kernel) // self.stride + 1
                return size, size, self.n_out
            case "maxpool", (size, _, channels) if self.pad == 0:
                size = pool_output_size(size, self.kernel, self.stride)
                return size, size, channels
            case "flatten", (_, _, _):
                return (math.prod(input_shape),)
            case "linear", (self.n_in,):
                return (self.n_out,)
            case ("relu" | "dropout", _) | ("logsoftmax", (_,)):
                return input_shape
        raise ValueError(f"{self} does not fit an input of shape {input_shape}")


@dataclass(frozen=True)
class Network:
    """A sequential network for square BGR images, which are normalised by ``mean`` and ``deviation``."""

    name: str
    image_size: int
    layers: tuple[Layer, ...]
    mean: tuple[float, float, float] = CHANNEL_MEANS
    deviation: tuple[float, float, float] = CHANNEL_STDS

    def __post_init__(self) -> None:
        if not self.layers or len({layer.name for layer in self.layers}) != len(
            self.layers
        ):
            raise ValueError(
                f"Network {self.name} needs layers, each with its own name"
            )
        try:
            self.output_shapes()
        except ValueError as error:
            raise ValueError(
                f"Network {self.name} does not fit image size {self.image_size}: {error}"
            ) from None

    def output_shapes(self) -> list[tuple[int, ...]]:
        shapes = [(self.image_size, self.image_size, 3)]
        for layer in self.layers:
            shapes.append(layer.output_shape(shapes[-1]))
        return shapes[1:]

    @cached_property
    def parameters(self) -> dict[ParameterName, tuple[int, ...]]:
        """Parameter shapes keyed by (layer, param), in layer order."""
        return {
            (layer.name, param): shape
            for layer in self.layers
            for param, shape in layer.parameter_shapes.items()
        }

    @property
    def n_values(self) -> int:
        return sum(math.prod(shape) for shape in self.parameters.values())

    @property
    def classifier(self) -> Layer:
        """The last layer with parameters, which has one output per class."""
        return next(layer for layer in reversed(self.layers) if layer.parameter_shapes)

    @property
    def class_num(self) -> int:
        return self.classifier.n_out

    @property
    def input_values(self) -> int:
        return 3 * self.image_size**2

    @property
    def output_values(self) -> int:
        return math.prod(self.output_shapes()[-1])

    @property
    def activation_values(self) -> int:
        """The total number of elements in the input and all layer outputs for one image."""
        return self.input_values + sum(
            math.prod(shape) for shape in self.output_shapes()
        )

    @property
    def multiply_adds(self) -> int:
        """The number of multiply-add operations in the forward pass for one image."""
        return sum(
            math.prod(layer.parameter_shapes["weight"]) * math.prod(shape[:-1])
            for layer, shape in zip(self.layers, self.output_shapes())
            if layer.parameter_shapes
        )

    @property
    def is_costly(self) -> bool:
        """Whether the cost of shuffling an image is negligible compared with its forward pass."""
        return self.multiply_adds > 10_000 * self.input_values

    def up_to(self, layer_name: str) -> Network:
        """Return a copy of the network truncated after the named layer."""
        names = [layer.name for layer in self.layers]
        if layer_name not in names:
            raise ValueError(f"Network {self.name} has no layer {layer_name!r}")
        return replace(self, layers=self.layers[: names.index(layer_name) + 1])

    def with_classes(self, class_num: int | None) -> Network:
        """Return a copy with ``class_num`` outputs, or the network unchanged if ``class_num`` is None."""
        if class_num is None:
            return self
        if class_num < 1:
            raise ValueError(f"The number of classes must be positive, not {class_num}")
        classifier = self.classifier
        layers = tuple(
            replace(layer, n_out=class_num) if layer is classifier else layer
            for layer in self.layers
        )
        return replace(self, layers=layers)

    def with_image_size(self, image_size: int | None) -> Network:
        """Return the network with a new input size, if given. Raises ValueError if layer shapes are incompatible."""
        return self if image_size is None else replace(self, image_size=image_size)

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, fields: Mapping) -> Network:
        layers = tuple(Layer(**layer) for layer in fields["layers"])
        return cls(
            fields["name"],
            fields["image_size"],
            layers,
            tuple(fields["mean"]),
            tuple(fields["deviation"]),
        )


def build_vgg(
    name: str = DEFAULT_NETWORK,
    class_num: int = DEFAULT_CLASS_NUM,
    image_size: int = DEFAULT_IMAGE_SIZE,
    blocks: Sequence[Sequence[int]] = VGG16_BLOCKS,
    hidden_units: int = VGG16_HIDDEN_UNITS,
    drop_rate: float = 0.5,
) -> Network:
    """Build a VGG network: blocks of 3 x 3 convolutions that each end in max pooling, then three dense layers.

    Layer names match the published pretrained weights. Only the classifier is named differently, so
    that it never loads weights trained for another set of classes.
    """
    layers, channels, size = [], 3, image_size
    for block_no, widths in enumerate(blocks, 1):
        for conv_no, width in enumerate(widths, 1):
            layers.append(
                Layer(
                    f"conv{block_no}_{conv_no}",
                    "conv",
                    channels,
                    width,
                    kernel=3,
                    stride=1,
                    pad=1,
                )
            )
            layers.append(Layer(f"relu{block_no}_{conv_no}", "relu"))
            channels = width
        layers.append(Layer(f"pool{block_no}", "maxpool", kernel=2, stride=2))
        size = pool_output_size(size, 2, 2)
    layers.append(Layer("flatten", "flatten"))
    for layer_no, n_in in ((6, channels * size * size), (7, hidden_units)):
        layers.append(Layer(f"fc{layer_no}", "linear", n_in, hidden_units))
        layers.append(Layer(f"relu{layer_no}", "relu"))
        layers.append(Layer(f"drop{layer_no}", "dropout", drop_rate=drop_rate))
    layers += [
        Layer("fc8_classes", "linear", hidden_units, class_num),
        Layer("loss", "logsoftmax"),
    ]
    return Network(name, image_size, tuple(layers))


def networks_from_table(
    definitions: DataFrame, names: Iterable[str]
) -> dict[str, Network]:
    """Load the named networks from a table with one row per layer. Raises ValueError for an unknown name."""
    names = sorted(set(names))
    rows = sorted(
        definitions.filter(col("network").isin(names)).collect(),
        key=lambda row: row.layer_no,
    )
    networks = {}
    for name in names:
        network_rows = [row for row in rows if row.network == name]
        if not network_rows:
            raise ValueError(f"Unknown model name {name!r}")
        layers = tuple(
            Layer(
                row.layer,
                row.kind,
                row.n_in,
                row.n_out,
                row.kernel,
                row.stride,
                row.pad,
                row.drop_rate,
            )
            for row in network_rows
        )
        networks[name] = Network(name, network_rows[0].image_size, layers)
    return networks


def find_network(
    name: str,
    class_num: int | None = None,
    definitions: DataFrame | None = None,
    image_size: int | None = None,
) -> Network:
    """Look up a network by name in ``definitions``. Without a table, only the built-in VGG16 is available."""
    if definitions is not None:
        network = networks_from_table(definitions, [name])[name]
    elif name.lower() == DEFAULT_NETWORK:
        network = build_vgg()
    else:
        raise ValueError(f"Unknown model name {name!r}")
    return network.with_classes(class_num).with_image_size(image_size)
