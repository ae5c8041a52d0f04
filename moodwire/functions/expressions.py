"""Expression helpers that Spark SQL lacks: let bindings and constant-time map lookups."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYS_PER_BUCKET = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates an expression at every reference inside a higher-order function, so a
    text would otherwise be re-tokenized for each of its tokens.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def build_map_lookup(
    entries: Mapping[str, float], value_type: str
) -> Callable[[Column], Column]:
    """Return a function that looks up a string column in ``entries``; missing keys yield null.

    Spark map lookups are linear scans, so the entries are hashed into small buckets by the
    CRC32 of the key and only the matching bucket is scanned.
    """
    num_buckets = len(entries) // KEYS_PER_BUCKET + 1
    buckets: list[dict[str, float]] = [{} for _ in range(num_buckets)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % num_buckets][key] = value
    buckets_json = json.dumps(buckets, separators=(",", ":"))
    hash_table = F.from_json(F.lit(buckets_json), f"ARRAY<MAP<STRING, {value_type}>>")

    def lookup(key: Column) -> Column:
        bucket_index = (F.crc32(key.cast("binary")) % num_buckets).cast("int")
        return F.try_element_at(F.get(hash_table, bucket_index), key)

    return lookup
