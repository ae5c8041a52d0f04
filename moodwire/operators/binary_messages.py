"""Protocol Buffers serialization of posts, validated against their topic's registered schema.

Requires the ``protobuf`` package on the driver and all executors.
"""

from collections.abc import Callable, Iterator, Sequence
from operator import attrgetter, methodcaller
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from moodwire.functions.times import from_epoch_millis
from moodwire.operators.validation import (
    filter_accepted,
    check_required,
    filter_rejected,
)
from moodwire.sources.tables import Appendable
from moodwire.workspace import cached

try:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError
except ImportError:
    descriptor_pb2 = None


class Field(NamedTuple):
    """One field of a registered schema. An ``instant`` is encoded as int64 epoch milliseconds."""

    number: int
    name: str
    type: str
    required: bool


POST_SCHEMA = (
    Field(1, "id", "string", required=True),
    Field(2, "user", "string", required=True),
    Field(3, "text", "string", required=True),
    Field(4, "platform", "string", required=False),
    Field(5, "timestamp", "instant", required=True),
)

# This edition has explicit field presence and validates strings as UTF-8.
_EDITION = "EDITION_2023"

# Maps each field type to its protobuf type and Spark SQL type.
_TYPE_MAPPING = {
    "string": ("TYPE_STRING", "string"),
    "int64": ("TYPE_INT64", "bigint"),
    "instant": ("TYPE_INT64", "bigint"),
    "double": ("TYPE_DOUBLE", "double"),
    "bool": ("TYPE_BOOL", "boolean"),
}


def encode_binary(schema: Sequence[Field] = POST_SCHEMA) -> Column:
    """Serialize the columns named in the schema as one protobuf message, omitting nulls."""
    load_class = _make_message_class_loader(schema)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        message_cls = load_class()
        for records in batches:
            payloads = [
                message_cls(**record).SerializeToString()
                for record in records.to_pylist()
            ]
            yield pa.array(payloads, pa.binary())

    def to_wire_column(field: Field) -> Column:
        return (F.unix_millis if field.type == "instant" else F.col)(field.name).alias(
            field.name
        )

    return encode(F.struct(*map(to_wire_column, schema)))


def check_binary_messages(
    messages: DataFrame, schema: Sequence[Field] = POST_SCHEMA
) -> DataFrame:
    """Decode ``value`` and flag missing required fields, as ``check_messages`` does for JSON.

    A payload is unreadable if it is null, truncated, not Protocol Buffers or has a string that is
    not UTF-8. Unknown fields are ignored, so producers can upgrade to a newer schema first; a
    known field sent with another wire type counts as missing.
    """
    load_class = _make_message_class_loader(schema)
    field_names = [field.name for field in schema]
    columns_ddl = ", ".join(
        f"`{field.name}` {_TYPE_MAPPING[field.type][1]}" for field in schema
    )
    decoded_type = StructType.fromDDL(f"readable boolean, {columns_ddl}")
    arrow_type = to_arrow_type(decoded_type)

    @F.arrow_udf(decoded_type)
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        message_cls = load_class()
        empty_message = message_cls()

        def parse_payload(payload: bytes | None):
            try:
                return message_cls.FromString(payload)
            except (DecodeError, TypeError):
                return empty_message

        def extract_field(posts: list, name: str) -> pa.Array:
            missing = ~np.fromiter(
                map(methodcaller("HasField", name), posts), bool, len(posts)
            )
            return pa.array(
                list(map(attrgetter(name), posts)), arrow_type[name].type, mask=missing
            )

        for payloads in batches:
            posts = list(map(parse_payload, payloads.to_numpy(zero_copy_only=False)))
            readable = pa.array(
                [post is not empty_message for post in posts], pa.bool_()
            )
            fields = [readable, *(extract_field(posts, name) for name in field_names)]
            yield pa.StructArray.from_arrays(fields, type=arrow_type)

    timestamps = {
        field.name: from_epoch_millis(F.col(field.name), first_year=1)
        for field in schema
        if field.type == "instant"
    }
    posts = messages.select("*", F.inline(F.array(decode("value")))).withColumns(
        timestamps
    )
    return check_required(posts, [field.name for field in schema if field.required])


def validate_binary_messages(
    deliveries: DataFrame,
    posts: Appendable,
    quarantine: Appendable,
    schema: Sequence[Field] = POST_SCHEMA,
) -> None:
    """Deduplicate messages, appending valid ones to ``posts`` and the rest to ``quarantine``."""
    messages = deliveries.dropDuplicates(["message_id"])
    with cached(check_binary_messages(messages, schema)) as validated:
        quarantine.append(filter_rejected(validated))
        posts.append(filter_accepted(validated))


def _make_message_class_loader(schema: Sequence[Field]) -> Callable[[], type]:
    """Return a loader that builds the message class on executors, since it cannot be pickled."""
    if descriptor_pb2 is None:
        raise ImportError("binary messages need the protobuf package")
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="post", syntax="editions", edition=_EDITION
    )
    post_proto = file_proto.message_type.add(name="Post")
    for field in schema:
        post_proto.field.add(
            name=field.name, number=field.number, type=_TYPE_MAPPING[field.type][0]
        )
    descriptor = file_proto.SerializeToString()

    def load_class() -> type:
        types = (
            descriptor_pool.DescriptorPool()
            .AddSerializedFile(descriptor)
            .message_types_by_name
        )
        return message_factory.GetMessageClass(types["Post"])

    return load_class
