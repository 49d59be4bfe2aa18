"""Scalar functions over columns.

Spark 4 runs with ANSI mode on, where casting bad text or dividing by zero raises.
These helpers use ``try_cast`` and ``try_divide`` so that a bad cell becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# A plain decimal number: optional sign, digits with an optional fraction, no
# exponent, no thousands separators, no NaN or Infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

_JSON_SPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str) -> Column:
    """Text to double when, without surrounding spaces, it is a plain decimal number.

    Empty text, ``1,234``, ``12.34M``, ``n/a``, ``1e5`` and ``NaN`` give NULL.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def lenient_double(c: Column | str) -> Column:
    """Any value to double; text that Spark cannot read as a number gives NULL."""
    return _col(c).try_cast("double")


def lenient_int(c: Column | str) -> Column:
    """Any value to int by way of double, so ``2020.0`` is 2020 and ``12.7`` is 12.

    Bad text gives NULL, as does a value outside the int range.
    """
    return _col(c).try_cast("double").try_cast("int")


def scaled_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num * scale / den``; NULL when either is NULL or the divisor is 0."""
    numerator = _col(num) if scale == 1.0 else _col(num) * F.lit(scale)
    return F.try_divide(numerator, _col(den))


def ratio_of(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a fraction; NULL when the divisor is 0 or NULL."""
    return scaled_ratio(num, den)


def round_half_up(c: Column | str, digits: int = 1) -> Column:
    """Rounds half away from zero on the decimal form of the value."""
    return F.round(_col(c), digits)


def percent_of(num: Column | str, den: Column | str, digits: int = 1) -> Column:
    """``num * 100 / den`` rounded half away from zero; NULL for a 0 or NULL divisor."""
    return round_half_up(scaled_ratio(num, den, 100.0), digits)


def genre_is(c: Column | str, genre: str) -> Column:
    """The whole genre list equals ``genre`` once trailing spaces are removed.

    Case-sensitive; ``Drama; Romance`` is not ``Drama``. NULL never matches.
    """
    return F.coalesce(F.rtrim(_col(c)) == F.lit(genre), F.lit(False))


def decode_payload(c: Column | str) -> Column:
    """Message bytes to UTF-8 text."""
    return _col(c).cast("string")


#: Only what the JSON standard allows.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column | str, fields: Sequence[str]) -> Column:
    """The top-level string fields of a JSON object as one struct, parsed once.

    A field missing from the object is NULL. A payload that is not one complete JSON
    object (cut off, an array, plain text, two objects, single quotes) gives a NULL
    struct. Escapes are decoded.

    The parser stops after the first value and ignores the rest, so the text is parsed
    as the only item of an array. Text that could close that array itself is also
    parsed as a field of an object, which it can't close in the same way.
    """
    text, item = _col(text), StructType([StructField(f, StringType()) for f in fields])
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(item), _STRICT)
    as_field = F.from_json(F.concat(F.lit('{"item":'), text, F.lit("}")), "item string, _corrupt_record string",
                           {**_STRICT, "columnNameOfCorruptRecord": "_corrupt_record"})
    bare = F.btrim(text, F.lit(_JSON_SPACE))
    is_object = (bare.startswith("{") & bare.endswith("}")
                 & F.when(text.rlike(r"\}\s*\]"), as_field["_corrupt_record"].isNull()).otherwise(True))
    only = F.transform(F.array(items), lambda found: F.when(F.size(found) == 1, found[0]))[0]
    return F.when(is_object, only)


def json_fields(text: Column | str, fields: Sequence[str]) -> list[Column]:
    """Top-level string fields of a JSON object, one column per field (see :func:`json_object`).

    To parse a column once for many fields, project :func:`json_object` first and
    read its fields from that column.
    """
    parsed = json_object(text, fields)
    return [parsed[f].alias(f) for f in fields]


def json_has_keys(text: Column | str, keys: Sequence[str]) -> Column:
    """True when the text is one JSON object holding every key in ``keys``.

    Extra keys and empty values do not matter; NULL text gives False.
    """
    found = F.json_object_keys(_col(text))
    has_all = json_object(text, keys).isNotNull()
    for key in keys:
        has_all = has_all & F.array_contains(found, F.lit(key))
    return F.coalesce(has_all, F.lit(False))


def encode_json(columns: Sequence[str]) -> Column:
    """A row as JSON text whose values are all strings; a NULL cell becomes ``""``."""
    return F.to_json(F.struct(*[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns]))
