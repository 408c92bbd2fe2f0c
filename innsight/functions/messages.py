"""Encoding and decoding of JSON messages carried in topic records.

Record values are UTF-8 JSON. Decoding never fails a job: a null, cut or
non-JSON value reads as all nulls, a field of the wrong JSON type (a quoted
id) reads as null, and field names match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number written as text: optional sign, digits with an optional
# fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def value_text(value: Column | str = "value") -> Column:
    """The record value as text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def decode(schema: T.StructType, value: Column | str = "value") -> Column:
    """The record value decoded as a JSON object with ``schema``."""
    return F.from_json(value_text(value), schema)


def decoded_fields(schema: T.StructType, value: Column | str = "value") -> list[Column]:
    """One column per schema field, null where the value does not decode."""
    msg = decode(schema, value)
    return [msg.getField(f.name).alias(f.name) for f in schema.fields]


def decimal_value(text: Column | str) -> Column:
    """A number from text holding a decimal number; null otherwise (``n/a``, ``NaN``)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def encode(*cols: Column | str) -> Column:
    """Columns encoded as one JSON object; null fields are left out."""
    return F.to_json(F.struct(*cols))
