"""Strict checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
SEAL = "hash of the document"


def parse_document(text: Column, kind: T.StructType | T.StringType) -> Column:
    """Parse ``text`` as one JSON document; :func:`document` and :func:`is_whole` read the result.

    Spark's reader stops after the first value and ignores what follows. Here the
    text is the first of two elements of an array, and its own hash the second.
    Text with more or less than one value gives another number of elements, and
    no text can end the array early with its own hash in it. NaN and Infinity
    literals and repeated field names are accepted.
    """
    mark = F.xxhash64(text).cast("string")
    if isinstance(kind, T.StructType):
        kind = T.StructType([*kind.fields, T.StructField(SEAL, T.LongType())])
        mark = F.concat(F.lit(f'{{"{SEAL}":'), mark, F.lit("}"))
    else:
        mark = F.concat(F.lit('"'), mark, F.lit('"'))
    return F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), T.ArrayType(kind), OPTIONS)


def document(parsed: Column) -> Column:
    """The value of a parsed document."""
    return F.get(parsed, F.lit(0))


def is_whole(parsed: Column, text: Column, kind: T.StructType | T.StringType) -> Column:
    """Whether all of ``text`` is one document of the wanted kind."""
    seal = F.get(parsed, F.lit(1))
    seal = seal[SEAL] if isinstance(kind, T.StructType) else seal.try_cast("bigint")
    return F.coalesce((F.size(parsed) == 2) & (seal == F.xxhash64(text)), F.lit(False))


def json_kind(text: Column) -> Column:
    """'array', 'object' or 'other' for one JSON document; NULL for other text."""
    first = F.substring(F.ltrim(F.translate(text, "\t\n\r", "   ")), 1, 1)
    return F.when(is_whole(parse_document(text, T.StringType()), text, T.StringType()),
                  F.when(first == "[", "array").when(first == "{", "object").otherwise("other"))
