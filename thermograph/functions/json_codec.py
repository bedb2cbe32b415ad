"""JSON encoding and decoding of reading payloads.

Decoding follows the fixed reading schema: ``sensor_id`` is a string (a JSON number keeps its text as
written), ``temperature`` and ``timestamp`` are doubles. JSON numbers, integers and the non-standard
tokens ``NaN``, ``Infinity`` and ``-Infinity`` become doubles; a JSON string, null or missing field
becomes null; anything but exactly one JSON object in UTF-8 gives three nulls. A ``sensor_id`` that is
a truth value, an object or an array is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_SCHEMA = "array<struct<sensor_id:string,temperature:string,timestamp:string>>"
_SENSOR_WITH_KIND = "array<struct<sensor_id:variant>>"
# A character that no exchanged text may hold, as Unicode reserves it for use inside a program.
_MARK = "\uffff"
# A number in the place of a value, after any strings, signs and words since the last one.
_NUMBER = (
    r"""\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\s,:{}\[\]]++|true|false|null)*+)"""
    r"""(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)(?=\s*+[,}\]])"""
)


def decode_readings(value: Column) -> Column:
    """An array with one struct ``(sensor_id, temperature, timestamp)``, read from UTF-8 JSON bytes.

    Take it apart with ``inline_outer`` where several fields or filters use the result: a payload is
    then parsed once, and a second time only if its ``sensor_id`` looks like an object, an array or a
    truth value.

    Numbers are first turned into marked strings, so that one strict parse tells them from strings and
    keeps their text. An end mark behind the payload shows that nothing in it closed the array early.
    """
    text = F.try_validate_utf8(value.cast("string"))
    marked = F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')
    whole = F.concat(F.lit("["), marked, F.lit(f',{{"temperature":"{_MARK}"}}]'))

    def number(token: Column) -> Column:
        return F.when(token.startswith(_MARK), F.substr(token, F.lit(2)).try_cast("double"))

    def fields(payload: Column) -> Column:
        elements = payload["elements"]
        complete = (F.size(elements) == 2) & (F.get(elements, F.lit(1))["temperature"] == _MARK)
        read = F.when(complete, F.get(elements, F.lit(0)))
        sensor = read["sensor_id"]
        exact = F.get(F.from_json(payload["text"], _SENSOR_WITH_KIND, _JSON_OPTIONS), F.lit(0))["sensor_id"]
        is_text = ~sensor.rlike(r"^(?:[\[{]|true$|false$)") | (F.schema_of_variant(exact) == "STRING")
        return F.struct(
            F.when(~is_text, None).when(sensor.startswith(_MARK), F.substr(sensor, F.lit(2))).otherwise(sensor).alias("sensor_id"),
            number(read["temperature"]).alias("temperature"),
            number(read["timestamp"]).alias("timestamp"),
        )

    def parsed(text: Column) -> Column:
        return F.struct(text.alias("text"), F.from_json(text, _SCHEMA, _JSON_OPTIONS).alias("elements"))

    return F.transform(F.transform(F.array(whole), parsed), fields)


def decode_reading(value: Column) -> Column:
    """The struct that ``decode_readings`` gives, never null itself."""
    return F.get(decode_readings(value), F.lit(0))


def _number_text(c: Column) -> Column:
    # Spark prints doubles so that they parse back to the same bits, and prints
    # NaN, Infinity and -Infinity as the bare tokens the decoder accepts.
    return F.coalesce(c.cast("string"), F.lit("null"))


def encode_reading(sensor_id: Column, temperature: Column, timestamp: Column) -> Column:
    """One JSON object ``{"sensor_id", "temperature", "timestamp"}`` as UTF-8 bytes.

    Null fields are written as JSON null; the string is escaped by Spark's JSON writer.
    """
    head = F.to_json(F.struct(sensor_id.alias("sensor_id")), {"ignoreNullFields": "false"})
    body = F.concat(
        F.regexp_replace(head, r"\}$", ""),
        F.lit(', "temperature": '),
        _number_text(temperature),
        F.lit(', "timestamp": '),
        _number_text(timestamp),
        F.lit("}"),
    )
    return body.cast("binary")
