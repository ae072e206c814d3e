"""A vector tile reader built on the protobuf package, independent of the library's implementation."""

from functools import cache

import pytest

# Message name -> [(field name, field number, type, repeated)], from the vector tile specification.
MESSAGE_FIELDS = {
    "Tile": [("layers", 3, "Layer", True)],
    "Layer": [
        ("name", 1, "string", False),
        ("features", 2, "Feature", True),
        ("keys", 3, "string", True),
        ("values", 4, "Value", True),
        ("extent", 5, "uint32", False),
        ("version", 15, "uint32", False),
    ],
    "Feature": [
        ("tags", 2, "uint32", True),
        ("type", 3, "uint32", False),
        ("geometry", 4, "uint32", True),
    ],
    "Value": [
        (f"{field_type}_value", number, field_type, False)
        for number, field_type in enumerate(
            ["string", "float", "double", "int64", "uint64", "sint64", "bool"], 1
        )
    ],
}


@cache
def tile_message():
    modules = ("descriptor_pb2", "descriptor_pool", "message_factory")
    descriptor_pb2, descriptor_pool, factory = (
        pytest.importorskip(f"google.protobuf.{name}") for name in modules
    )
    file_proto = descriptor_pb2.FileDescriptorProto(name="tile.proto")
    for name, fields in MESSAGE_FIELDS.items():
        message = file_proto.message_type.add(name=name)
        for field_name, number, type_, repeated in fields:
            type_kwargs = (
                {"type_name": type_}
                if type_ in MESSAGE_FIELDS
                else {"type": f"TYPE_{type_.upper()}"}
            )
            label = "LABEL_REPEATED" if repeated else "LABEL_OPTIONAL"
            message.field.add(
                name=field_name, number=number, label=label, **type_kwargs
            )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return factory.GetMessageClass(pool.FindMessageTypeByName("Tile"))


def layers(tile: bytes):
    return tile_message().FromString(bytes(tile)).layers


def features(layer):
    """Yield each polygon feature's properties and the vertices of its single ring."""
    for feature in layer.features:
        tag_pairs = zip(feature.tags[::2], feature.tags[1::2])
        properties = {
            layer.keys[key]: layer.values[value].ListFields()[0][1]
            for key, value in tag_pairs
        }
        move_to, *start, line_to = feature.geometry[:4]
        assert (feature.type, move_to, line_to & 7, feature.geometry[-1]) == (
            3,
            9,
            2,
            15,
        )
        deltas = [
            (zigzag >> 1) ^ -(zigzag & 1)
            for zigzag in (*start, *feature.geometry[4:-1])
        ]
        assert len(deltas) == 2 + 2 * (line_to >> 3)
        yield properties, [
            (sum(deltas[0:end:2]), sum(deltas[1:end:2]))
            for end in range(2, len(deltas) + 1, 2)
        ]
