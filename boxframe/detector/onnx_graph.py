"""Build and serialize ONNX models. Field numbers and type codes follow `onnx.proto`."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np

TensorSpec = tuple[str, type, Sequence[int | str]]
"""A graph input or output: its name, element type and shape, with symbolic names for dynamic axes."""

_FORMAT_VERSION, _OPERATOR_SET = 8, 18
_ELEMENT_TYPES = {
    "float32": 1,
    "uint8": 2,
    "int32": 6,
    "int64": 7,
    "bool": 9,
    "float64": 11,
}
# (value field number, type code) for INT, STRING, GRAPH and INTS attributes.
_ATTRIBUTE_ENCODINGS = {int: (3, 2), str: (4, 3), bytes: (6, 5), list: (8, 7)}


class GraphBuilder:
    """`graph.Add(a, 1.0)` adds a node and returns its output name. Non-string inputs become constants."""

    def __init__(self, name: str):
        self._name, self._fields = name, []

    def __getattr__(self, operator: str) -> Callable[..., str]:
        return partial(self.node, operator)

    def node(
        self,
        operator: str,
        *inputs: object,
        outputs: Sequence[str] = (),
        **attributes: object,
    ) -> str:
        fields = [
            _encode_field(1, value if isinstance(value, str) else self._constant(value))
            for value in inputs
        ]
        outputs = outputs or [self._fresh_name()]
        for name, value in attributes.items():
            field_number, type_code = _ATTRIBUTE_ENCODINGS[type(value)]
            values = (
                _encode_field(field_number, item)
                for item in (value if isinstance(value, list) else [value])
            )
            fields.append(
                _encode_field(
                    5, _encode_field(1, name), *values, _encode_field(20, type_code)
                )
            )
        self._fields.append(
            _encode_field(
                1,
                *fields,
                *(_encode_field(2, name) for name in outputs),
                _encode_field(4, operator),
            )
        )
        return outputs[0]

    def cast(self, value: str, dtype: type) -> str:
        return self.node("Cast", value, to=_ELEMENT_TYPES[np.dtype(dtype).name])

    def cut(self, value: str, axis: int, start: int = 0, stop: int = 2**62) -> str:
        return self.node("Slice", value, [start], [stop], [axis])

    def encode(
        self, inputs: Sequence[TensorSpec], outputs: Sequence[TensorSpec]
    ) -> bytes:
        value_infos = [_encode_value_info(11, *spec) for spec in inputs] + [
            _encode_value_info(12, *spec) for spec in outputs
        ]
        return b"".join([*self._fields, _encode_field(2, self._name), *value_infos])

    def _constant(self, value: object) -> str:
        tensor = np.asarray(value)
        name = self._fresh_name()
        shape_and_dtype = [
            *(_encode_field(1, size) for size in tensor.shape),
            _encode_field(2, _ELEMENT_TYPES[tensor.dtype.name]),
        ]
        self._fields.append(
            _encode_field(
                5,
                *shape_and_dtype,
                _encode_field(8, name),
                _encode_field(9, tensor.tobytes()),
            )
        )
        return name

    def _fresh_name(self) -> str:
        return f"{self._name}_{len(self._fields)}"


def serialize_model(graph: bytes, metadata: Mapping[str, str]) -> bytes:
    metadata_props = (
        _encode_field(14, _encode_field(1, key), _encode_field(2, value))
        for key, value in metadata.items()
    )
    return b"".join(
        [
            _encode_field(1, _FORMAT_VERSION),
            _encode_field(7, graph),
            _encode_field(8, _encode_field(2, _OPERATOR_SET)),
            *metadata_props,
        ]
    )


def _encode_value_info(
    field_number: int, name: str, dtype: type, shape: Sequence[int | str]
) -> bytes:
    shape_field = _encode_field(
        2,
        b"",
        *(
            _encode_field(1, _encode_field(2 if isinstance(dim, str) else 1, dim))
            for dim in shape
        ),
    )
    return _encode_field(
        field_number,
        _encode_field(1, name),
        _encode_field(
            2,
            _encode_field(
                1, _encode_field(1, _ELEMENT_TYPES[np.dtype(dtype).name]), shape_field
            ),
        ),
    )


def _encode_field(
    field_number: int, value: int | str | bytes, *extra_fields: bytes
) -> bytes:
    """Encode a protobuf field: an integer, a string, or a nested message built from its encoded fields."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value % 2**64)
    payload = b"".join(
        [value.encode() if isinstance(value, str) else value, *extra_fields]
    )
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
