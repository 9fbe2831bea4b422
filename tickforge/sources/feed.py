"""Decoding of the broker's raw feed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.schemas import MESSAGE, RAW_COLUMNS

PRICE = "PRICE"

# A JSON object, possibly surrounded by white space, and nothing else.
JSON_OBJECT_TEXT = r"(?s)^\s*\{.*\}\s*$"

# Variant type names of the JSON values each declared scalar type accepts.
_VARIANT_TYPES = {T.StringType: "STRING", T.BooleanType: "BOOLEAN", T.LongType: "BIGINT"}


def _with_variant_leaves(dtype: T.DataType) -> T.DataType:
    """``dtype`` with every scalar replaced by VARIANT, keeping its shape."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variant_leaves(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_with_variant_leaves(dtype.elementType))
    return T.VariantType()


def _typed(value: Column, dtype: T.DataType) -> Column:
    """A parsed value with VARIANT leaves as ``dtype``: each leaf is kept only
    when its JSON type is the declared one, and is null otherwise."""
    if isinstance(dtype, T.StructType):
        return F.struct(*[_typed(value.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda e: _typed(e, dtype.elementType))
    kind = F.schema_of_variant(value)
    return F.when(kind == _VARIANT_TYPES[type(dtype)], F.variant_get(value, "$", dtype.simpleString()))


def decode_feed(lines: DataFrame, value_col: str = "value", check_types: bool = True) -> DataFrame:
    """Feed lines to raw price ticks.

    A line is kept when it is one valid JSON object (white space around it
    allowed) whose ``type`` is exactly ``PRICE``. Blank lines, lines cut short,
    heartbeats and other types are dropped; non-tradeable, crossed and
    empty-book messages are kept. Fields are read with the declared message
    schema, never inferred: a field that is absent, or whose JSON type is not
    the declared one, is null.

    The JSON is parsed once, with VARIANT leaves, so that each leaf's JSON
    type can be checked. ``check_types=False`` reads text leaves directly,
    which is about three times cheaper but turns a number given where text is
    expected into its text. All other columns of ``lines`` (such as ``seq``,
    ``broker``, ``received_at``) are passed through ahead of the message
    fields. Works on batch and streaming DataFrames alike.
    """
    passthrough = [c for c in lines.columns if c != value_col]
    text = F.col(value_col)
    schema = _with_variant_leaves(MESSAGE) if check_types else MESSAGE
    # Read as the only element of an array, a line with anything after its object
    # is no valid JSON. Exploding the array parses each line once; its fields are
    # then plain columns, so the checks below never repeat the parse.
    alone = F.when(text.rlike(JSON_OBJECT_TEXT), F.concat(F.lit("["), text, F.lit("]")))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    parsed = F.from_json(alone, T.ArrayType(schema), options)
    fields = lines.select(*passthrough, F.inline(F.transform(F.array(parsed), lambda m: F.when(F.size(m) == 1, m[0]))))
    if check_types:
        fields = fields.select(*passthrough, *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in MESSAGE.fields])
    return fields.filter(F.col("type") == F.lit(PRICE)).select(*passthrough, *RAW_COLUMNS)
