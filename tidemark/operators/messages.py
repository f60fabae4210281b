"""Client message decoding, validation, encoding, trimming and routing.

A message value is decodable when its whole text is one JSON object, JSON
white space around it allowed.  Decoding parses the value once, as the first
element of a JSON array whose second element is a marker: trailing text, a
value that closes the array early, a second object, a byte-order mark, an empty
text, a bare ``null`` or a scalar then fail to parse or do not give exactly one
object before the marker.  Fields are read with the declared schema, never an
inferred one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidemark.sources.schemas import MESSAGE_FIELDS

# Strict JSON: no single quotes, no NaN or Infinity tokens.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Routes of the client router: client value -> sink name.
CLIENT_ROUTES = {"android": "sink_table1", "ios": "sink_table2"}


_MARKER = "_end_of_value"


def _wrapped(value: Column, fields: StructType) -> Column:
    marked = StructType([*fields.fields, StructField(_MARKER, StringType())])
    end = F.concat(F.lit(f', {{"{_MARKER}": "'), _hash_of(value), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), value, end), ArrayType(marked), _STRICT_JSON)


def _hash_of(value: Column) -> Column:
    """The marker's content: a value cannot bring the marker itself, since that would change its hash."""
    return F.xxhash64(value).cast("string")


def decode(df: DataFrame, value: str = "value", fields: StructType = MESSAGE_FIELDS, valid: str = "_valid") -> DataFrame:
    """Add the declared ``fields`` and a ``valid`` flag (true for one JSON object).

    Each value is parsed once: the parse result comes out of a one-row
    generator, which the optimizer does not inline into the later flag,
    fields or filters on them.
    """
    parsed = F.col("_decoded")
    one_object = (
        (F.size(parsed) == 2)
        & F.get(parsed, F.lit(0)).isNotNull()
        & (F.get(parsed, F.lit(1))[_MARKER] == _hash_of(F.col(value)))
    )
    return (
        df.select("*", F.explode_outer(F.array(_wrapped(F.col(value), fields))).alias("_decoded"))
        .withColumn(valid, F.coalesce(one_object, F.lit(False)))
        .withColumns({f.name: F.when(F.col(valid), F.get("_decoded", F.lit(0))[f.name]) for f in fields.fields})
        .drop("_decoded")
    )


def decoded_messages(df: DataFrame, value: str = "value", fields: StructType = MESSAGE_FIELDS) -> DataFrame:
    """Rows whose value is one JSON object, with the declared fields added."""
    return decode(df, value, fields).where(F.col("_valid")).drop("_valid")


def quarantined_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is NULL or not one JSON object: the reader's side output."""
    return decode(df, value).where(~F.col("_valid")).drop("_valid", *[f.name for f in MESSAGE_FIELDS.fields])


def decode_strict(df: DataFrame, value: str = "value", fields: StructType = MESSAGE_FIELDS) -> DataFrame:
    """Decode with no parse-error tolerance: a value that :func:`decode` rejects fails the job; a NULL one gives NULLs."""
    good = F.col("_valid") | F.col(value).isNull()
    failed = F.raise_error(F.concat(F.lit("malformed message: "), F.col(value)))
    return decode(df, value, fields).withColumns(
        {f.name: F.when(good, F.col(f.name)).otherwise(failed.cast(f.dataType)) for f in fields.fields}).drop("_valid")


def encode(df: DataFrame, cols: tuple[str, ...] = ("data", "client"), out: str = "value_json") -> DataFrame:
    """One JSON object per row with ``cols`` as members; NULLs are written as JSON null."""
    return df.withColumn(out, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))


def trim_payload(df: DataFrame, col: str = "data", n: int = 6) -> DataFrame:
    """Cut ``col`` to its first ``n`` characters, counted as Unicode code points."""
    return df.withColumn(col, F.substring(F.col(col), 1, n))


def route_name(client: str = "client", routes: dict[str, str] = CLIENT_ROUTES) -> Column:
    """Sink of each row by exact client text; NULL for clients no route names."""
    expr = None
    for value, sink in routes.items():
        expr = (F.when if expr is None else expr.when)(F.col(client) == F.lit(value), F.lit(sink))
    return expr
