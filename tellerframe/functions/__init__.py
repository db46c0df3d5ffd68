"""Column expressions used across the jobs; all run inside the JVM."""

from tellerframe.functions.columns import (
    cast_fields,
    count_matches,
    distinct_size,
    flag_or_null,
    json_attr,
    log_score,
    payload_fields,
    payload_variant,
    split_anchored,
    strip_spaces,
    unwrap_payload,
)

__all__ = [
    "cast_fields",
    "count_matches",
    "distinct_size",
    "flag_or_null",
    "json_attr",
    "log_score",
    "payload_fields",
    "payload_variant",
    "split_anchored",
    "strip_spaces",
    "unwrap_payload",
]
