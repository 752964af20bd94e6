"""Tolerant parsing of raw JSON lines from an intake folder.

A line is parsed under a fixed schema. A complete object yields its typed
fields; a field of the wrong type becomes null and marks the record corrupt;
a line that is not one JSON object (cut off, an HTML error page, blanks)
yields nulls and is corrupt. The raw line is kept for every corrupt record so
it can be quarantined and replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from triage.schemas import WIRE_MESSAGE

TEXT_FIELD = "message_text"
# Helper column: true when the line holds one JSON object.
IS_OBJECT = "_is_object"

REASON_UNPARSEABLE = "unparseable"
REASON_MISSING_TEXT = "missing_text"


def _parse_schema(schema: T.StructType) -> T.StructType:
    # Text fields are parsed as VARIANT so that a number or object given as
    # text can be told apart from a string and treated as a wrong type.
    fields = [T.StructField(f.name, T.VariantType()) if f.dataType == T.StringType() else f
              for f in schema.fields]
    return T.StructType(fields + [T.StructField("_corrupt_record", T.StringType())])


# Put behind a line to see that parsing got that far.
_END = "end of line"


def is_one_object(line: Column) -> Column:
    """True when a line is one complete JSON object with nothing after it.

    The JSON parsers stop after the first value, so the line is parsed as the
    first of two list elements. Elements are read as text, which allows for repeated keys.
    """
    listed = F.from_json(F.concat(F.lit("["), line, F.lit(f',"{_END}"]')), "array<string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(line.rlike(r"^\s*\{") & (F.size(listed) == 2) & (F.element_at(listed, -1) == F.lit(_END)),
                      F.lit(False))


def parse_json_lines(df: DataFrame, line_col: str = "line", schema: T.StructType = WIRE_MESSAGE,
                     keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Parse ``line_col`` under ``schema``; add the fields, ``corrupt_record`` and ``_is_object``.

    Columns named in ``keep`` are carried through in front of the fields.
    Empty lines should be filtered out by the caller when they carry nothing.
    """
    parsed = F.from_json(F.col(line_col), _parse_schema(schema),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                          "allowNonNumericNumbers": "false"})
    staged = df.select(*[F.col(c) for c in keep], F.col(line_col).alias("_line"), parsed.alias("_p"),
                       is_one_object(F.col(line_col)).alias(IS_OBJECT))
    texts = [f.name for f in schema.fields if f.dataType == T.StringType()]

    def is_text(name: str) -> Column:
        return F.schema_of_variant(F.col(f"_p.{name}")) == F.lit("STRING")

    def field(f: T.StructField) -> Column:
        value = F.col(f"_p.{f.name}")
        if f.name in texts:
            value = F.when(is_text(f.name), F.variant_get(value, "$", "string"))
        return F.when(F.col(IS_OBJECT), value).cast(f.dataType).alias(f.name)

    wrong_type = F.lit(False)
    for name in texts:
        value = F.col(f"_p.{name}")
        wrong_type = wrong_type | (value.isNotNull() & ~F.is_variant_null(value) & ~is_text(name))
    corrupt = F.when(~F.col(IS_OBJECT) | F.col("_p._corrupt_record").isNotNull() | wrong_type, F.col("_line"))
    return staged.select(*[F.col(c) for c in keep], *[field(f) for f in schema.fields],
                         corrupt.alias("corrupt_record"), F.col(IS_OBJECT))


def reject_reason(text_col: str = TEXT_FIELD) -> Column:
    """Why a parsed line cannot be scored, or null when it can."""
    return (F.when(~F.col(IS_OBJECT), F.lit(REASON_UNPARSEABLE))
            .when(F.col(text_col).isNull(), F.lit(REASON_MISSING_TEXT)))
