"""Inspection of message bodies.

A body is bytes that should hold one UTF-8 JSON object. Nearly all bodies are flat
objects in plain JSON, and Spark's own functions decode those. Spark's JSON readers
differ from the producer's JSON rules elsewhere (they accept text after the value,
for example), so all other bodies go to a vectorized (Arrow-batched) pandas UDF.
Either way each body is decoded once, and reported with:

* ``error_type``: ``bad_utf8``, ``bad_json`` or ``not_object`` (null when the
  body is a JSON object);
* ``date_kind``: ``absent``, ``string`` or ``other`` for ``album_release_date``
  (``other`` covers JSON null and non-strings);
* the payload fields with their JSON types checked: text fields only when JSON
  strings, ``duration_min`` only when a JSON number (NaN and infinities
  included), ``duration_text`` when it is a string instead, and ``genres``
  only when every element is a string.

Everything else (routing, labels, line rewriting, aggregation) stays in
Spark's own expressions.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

TEXT_FIELDS = ["track_id", "track_name", "artist", "album", "album_id", "album_release_date"]

INSPECTION_TYPE = StructType(
    [StructField("error_type", StringType()), StructField("date_kind", StringType())]
    + [StructField(name, StringType()) for name in TEXT_FIELDS]
    + [
        StructField("duration_min", DoubleType()),
        StructField("duration_nan", BooleanType()),
        StructField("duration_text", StringType()),
        StructField("genres", ArrayType(StringType())),
    ]
)

# A flat JSON object whose payload fields have their usual types, without surrogate
# escapes. Possessive quantifiers keep the match linear.
_SPACE = r"[ \t\r\n]*+"
_TEXT = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4}))*+"'
_NUMBER = r"(?:-(?!0))?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,15})?"
_LIST = rf"\[{_SPACE}(?:{_TEXT}{_SPACE}(?:,{_SPACE}{_TEXT}{_SPACE})*+)?\]"
_USUAL = {**dict.fromkeys(TEXT_FIELDS, _TEXT), "duration_min": f"(?:{_NUMBER}|NaN)", "genres": _LIST}
_OTHER = rf'"(?!(?:{"|".join(_USUAL)})")[^"\\\x00-\x1f]*+"{_SPACE}:{_SPACE}(?:{_TEXT}|{_NUMBER}|{_LIST}|NaN|true|false|null)'
_PAIR = "(?:" + "|".join([*(rf'"{name}"{_SPACE}:{_SPACE}{value}' for name, value in _USUAL.items()), _OTHER]) + ")" + _SPACE
_PLAIN_OBJECT = rf"\A{_SPACE}\{{{_SPACE}(?:{_PAIR}(?:,{_SPACE}{_PAIR})*+)?\}}{_SPACE}\z"

_COLUMNS = [
    "error_type", "date_kind", *TEXT_FIELDS, "duration_min", "duration_nan", "duration_text", "genres"
]


def _as_number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    try:
        return float(value)
    except OverflowError:
        return math.copysign(math.inf, value)


def _parse_int(digits: str) -> int | float:
    """An integer, or the nearest double where Python refuses to convert so many digits."""
    try:
        return int(digits)
    except ValueError:
        return float(digits)


def _storable(text: str) -> str:
    """``text`` with lone surrogates, which UTF-8 cannot hold, replaced."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _inspect_one(body) -> tuple:
    empty = (None,) * (len(_COLUMNS) - 1)
    if body is None:
        return ("bad_utf8", *empty)
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8", *empty)
    try:
        obj = json.loads(text, parse_int=_parse_int)
    except (ValueError, RecursionError):  # too deeply nested to read counts as broken
        return ("bad_json", *empty)
    if not isinstance(obj, dict):
        return ("not_object", *empty)
    if "album_release_date" not in obj:
        date_kind = "absent"
    elif isinstance(obj["album_release_date"], str):
        date_kind = "string"
    else:
        date_kind = "other"
    texts = [_storable(obj[name]) if isinstance(obj.get(name), str) else None for name in TEXT_FIELDS]
    raw_duration = obj.get("duration_min")
    duration_text = _storable(raw_duration) if isinstance(raw_duration, str) else None
    genres = obj.get("genres")
    if not (isinstance(genres, list) and all(isinstance(g, str) for g in genres)):
        genres = None
    else:
        genres = [_storable(g) for g in genres]
    number = _as_number(raw_duration)
    # Arrow turns a pandas NaN into null, so NaN travels as a flag.
    is_nan = number is not None and math.isnan(number)
    return (None, date_kind, *texts, None if is_nan else number, is_nan, duration_text, genres)


def _inspect_batch(is_plain: pd.Series, bodies: pd.Series) -> pd.DataFrame:
    """Descriptions of the bodies that are not plain; empty rows for the others."""
    nothing = (None,) * len(_COLUMNS)
    rows = [nothing if plain else _inspect_one(body) for plain, body in zip(is_plain, bodies)]
    return pd.DataFrame.from_records(rows, columns=_COLUMNS)


# Declared non-deterministic only so that the optimizer evaluates it once per
# row instead of copying the call into every filter and projection that uses it.
_inspect_bodies = pandas_udf(_inspect_batch, INSPECTION_TYPE).asNondeterministic()

_VALUES = ", ".join(f"{name} string" for name in TEXT_FIELDS) + ", duration_min double, genres array<string>"


def _plain_fields(values: Column) -> dict[str, Column]:
    """The description of a plain body from its payload fields."""
    nothing = F.lit(None).cast("string")
    kind = F.when(values["album_release_date"].isNull(), "absent").otherwise("string")
    fields = {name: values[name] for name in [*TEXT_FIELDS, "duration_min", "genres"]}
    return {"error_type": nothing, "date_kind": kind, "duration_text": nothing, **fields}


def with_inspected_body(df: DataFrame, body: str, out: str) -> DataFrame:
    """``df`` plus column ``out``: the struct describing binary column ``body``.

    The UDF result is materialized as its own column; since it is declared
    non-deterministic, Spark neither copies the call into later filters nor
    re-evaluates it per field. The values of plain bodies are a column below it,
    so they are parsed once too.
    """
    plain, values_col, raw_col = f"{out}__plain", f"{out}__values", f"{out}__raw"
    content = F.try_validate_utf8(F.col(body).cast("string"))
    staged = df.withColumn(plain, F.coalesce(content.rlike(_PLAIN_OBJECT), F.lit(False)))
    staged = staged.withColumn(values_col, F.from_json(F.when(F.col(plain), F.col(body).cast("string")), _VALUES))
    staged = staged.withColumn(raw_col, _inspect_bodies(F.col(plain), F.when(~F.col(plain), F.col(body))))
    raw = F.col(raw_col)
    easy = _plain_fields(F.col(values_col))
    hard = {name: raw[name] for name in _COLUMNS if name != "duration_nan"}
    hard["duration_min"] = F.when(raw["duration_nan"], F.lit(float("nan"))).otherwise(raw["duration_min"])
    fields = [F.when(F.col(plain), easy[name]).otherwise(hard[name]).alias(name) for name in hard]
    return staged.withColumn(out, F.struct(*fields)).drop(raw_col, values_col, plain)


def single_line(text) -> Column:
    """The body text with each CR and LF replaced by a space.

    JSON allows raw line breaks only as white space between tokens, so the
    line holds the same JSON value as the body.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, "[\r\n]", " ")


@pandas_udf(BinaryType())
def _decode_base64(texts: pd.Series) -> pd.Series:
    import base64
    import binascii

    def one(text):
        if text is None:
            return None
        try:
            return base64.b64decode(text.encode("ascii", "ignore"))
        except (binascii.Error, ValueError):
            return None

    return pd.Series([one(t) for t in texts], dtype=object)


def decode_base64(text) -> Column:
    """Bytes of base64 text, skipping characters outside the alphabet (such as
    line breaks); null when the length or padding is wrong."""
    c = F.col(text) if isinstance(text, str) else text
    return _decode_base64(c)


def encode_base64(data) -> Column:
    """Base64 text of bytes on one line (Spark's encoder breaks lines at 76 characters)."""
    c = F.col(data) if isinstance(data, str) else data
    return F.regexp_replace(F.base64(c), "[\r\n]", "")
