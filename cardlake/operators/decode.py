"""Decode topic payloads into the 22 transaction fields as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schemas import FIELDS, TEXT_FIELDS
from cardlake.session import spread


_TEXT = r'"(?:[^"\\]|\\.)*+"'


def _nested(depth: int) -> str:
    """A pattern for one array or object that holds at most ``depth`` more levels."""
    inner = f"|{_nested(depth - 1)}" if depth else ""
    return rf'[\[{{](?:[^"\[\]{{}}]|{_TEXT}{inner})*+[\]}}]'


# A number as a member's value, found by stepping over texts and nested values from the start or the last match.
_NESTED = _nested(3)
_NUMBER_MEMBER = (
    rf'\G((?:\A\s*\{{)?(?:[^":\[{{]|{_TEXT}|{_NESTED}|:(?!\s*-?[0-9]))*+:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)
_OBJECT = rf'\A\s*\{{(?:[^"\[{{]|{_TEXT}|{_NESTED})*+\z'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the payload"


def decode_payload(value: Column) -> Column:
    """Struct (fields, end): the 22 fields as text; ``end`` is 0 when the text is one JSON value and nothing else.

    Keys match by exact name; a repeated key keeps its last value; JSON null and
    absent keys give NULL. A number keeps its digits as written; inside nested
    values, and beside values nested more than four deep, the parser rewrites it. The payload is read
    as a member of an object with one more member after it, which is only found
    if the payload ends where its value does.
    """
    numbers = value.rlike(r'"\s*:\s*-?[0-9]') & value.rlike(_OBJECT)
    quoted = F.when(numbers, F.regexp_replace(value, _NUMBER_MEMBER, '$1"$2"')).otherwise(value)
    schema = T.StructType([T.StructField("fields", TEXT_FIELDS), T.StructField(_END, T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"fields":'), quoted, F.lit(f',"{_END}":0}}')), schema, _STRICT)
    return F.struct(parsed["fields"].alias("fields"), parsed[_END].alias("end"))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition_id", "msg_offset")) -> DataFrame:
    """``keep`` columns, ``parsed`` and the 22 field columns for every message.

    ``parsed`` is false for anything but one JSON object.
    """
    payload = spread(messages).select(*keep, decode_payload(F.col("value")).alias("_p"))
    parsed = F.col("_p.end").isNotNull() & F.col("_p.fields").isNotNull()
    return payload.select(*keep, parsed.alias("parsed"), F.col("_p.fields").alias("_f")).select(
        *keep, "parsed", *[F.when(F.col("parsed"), F.col("_f")[name]).alias(name) for name in FIELDS]
    )
