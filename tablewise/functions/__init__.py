"""Scalar column functions: lenient numbers, JSON payload codecs, ratios and text matches.

All of them are built from ``pyspark.sql.functions`` and stay inside the JVM, so they
take part in whole-stage code generation.
"""

from tablewise.functions.scalars import (
    PLAIN_DECIMAL,
    decode_payload,
    encode_json,
    genre_is,
    json_fields,
    json_has_keys,
    json_object,
    lenient_double,
    lenient_int,
    percent_of,
    plain_number,
    ratio_of,
    round_half_up,
    scaled_ratio,
)

__all__ = [
    "PLAIN_DECIMAL",
    "decode_payload",
    "encode_json",
    "genre_is",
    "json_fields",
    "json_has_keys",
    "json_object",
    "lenient_double",
    "lenient_int",
    "percent_of",
    "plain_number",
    "ratio_of",
    "round_half_up",
    "scaled_ratio",
]
