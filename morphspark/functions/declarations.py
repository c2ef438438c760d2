"""Column declarations: ``name:type,name:type`` -> ordered output columns.

Rules: split on ','; empty pieces at the end are dropped (a trailing comma is
legal); each piece is trimmed of ASCII white space and split on ':'; name and
type are the first two parts, trimmed, and any further parts are ignored. A
declaration is rejected as a whole if it has no pieces, or a piece lacks a
type, has an empty name, or names a type other than the six below (letter case
ignored). A repeated name keeps its first position and its last type.

``parse_declaration`` applies the rules to one string on the Spark driver (job
arguments are checked before any data is read); ``declared_columns`` applies
them to a column of declarations with Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declarable type names and the Spark type each becomes.
TYPE_NAMES = {
    "integer": "bigint",
    "string": "string",
    "bytes": "binary",
    "float": "double",
    "boolean": "boolean",
    "timestamp": "timestamp",
}

SPARK_TYPES = {
    "bigint": T.LongType(), "string": T.StringType(), "binary": T.BinaryType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
}

ASCII_WHITESPACE = " \t\n\r\x0b\x0c"
_TRIM_PATTERN = "^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$"

# An output column name: letters, digits and underscores, not starting with a digit.
OUTPUT_NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"


class DeclarationError(ValueError):
    pass


def parse_declaration(spec: "str | None") -> list[tuple[str, str]]:
    """[(column name, Spark type name)] in output order, or DeclarationError."""
    if spec is None:
        raise DeclarationError("the column declaration is missing")
    pieces = spec.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    if not pieces:
        raise DeclarationError("the column declaration is empty")
    order: list[str] = []
    types: dict[str, str] = {}
    for piece in pieces:
        parts = piece.strip(ASCII_WHITESPACE).split(":")
        if len(parts) < 2:
            raise DeclarationError(f"declaration entry {piece!r} has no type")
        name = parts[0].strip(ASCII_WHITESPACE)
        type_name = parts[1].strip(ASCII_WHITESPACE).lower()
        if not name:
            raise DeclarationError(f"declaration entry {piece!r} has no name")
        if type_name not in TYPE_NAMES:
            raise DeclarationError(f"declaration entry {piece!r} has unsupported type "
                                   f"{parts[1].strip(ASCII_WHITESPACE)!r}; expected one of "
                                   f"{', '.join(TYPE_NAMES)}")
        if name not in types:
            order.append(name)
        types[name] = TYPE_NAMES[type_name]
    return [(name, types[name]) for name in order]


def _trim_ascii(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def declaration_pieces(spec: Column) -> Column:
    """array<struct<name, type, ok>> of a declaration, trailing empty pieces dropped."""
    raw = F.split(spec, ",", -1)
    trailing = F.length(F.regexp_extract(spec, ",*$", 0))
    pieces = F.slice(raw, 1, F.greatest(F.size(raw) - trailing, F.lit(0)))

    def piece(p: Column) -> Column:
        parts = F.split(_trim_ascii(p), ":", -1)
        name = _trim_ascii(F.try_element_at(parts, F.lit(1)))
        type_name = F.lower(_trim_ascii(F.try_element_at(parts, F.lit(2))))
        ok = F.coalesce((F.size(parts) >= 2) & (F.length(name) > 0)
                        & type_name.isin(*TYPE_NAMES.keys()), F.lit(False))
        return F.struct(name.alias("name"), type_name.alias("type"), ok.alias("ok"))
    # A spec that is only commas (or empty) keeps one empty piece, which is invalid.
    return F.transform(F.when(F.size(pieces) == 0, F.array(F.lit(""))).otherwise(pieces), piece)


def declared_columns(requests: DataFrame, key: str = "request_id",
                     spec_col: str = "columns_spec") -> DataFrame:
    """key, position, column_name, spark_type for every valid declaration."""
    types = F.create_map(*[x for k, v in TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    pieces = requests.select(key, declaration_pieces(F.col(spec_col)).alias("pieces"))
    valid = pieces.where(F.forall("pieces", lambda p: p["ok"]))
    exploded = valid.select(key, F.posexplode("pieces").alias("idx", "p"))
    per_name = exploded.groupBy(key, F.col("p.name").alias("column_name")).agg(
        F.min("idx").alias("first_idx"), F.max_by("p.type", "idx").alias("type"))
    w = Window.partitionBy(key).orderBy("first_idx")
    return per_name.select(
        key, (F.row_number().over(w) - 1).cast("bigint").alias("position"), "column_name",
        F.element_at(types, F.col("type")).alias("spark_type"))
