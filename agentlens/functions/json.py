"""Extraction from the JSON text columns of the log.

Payload columns are JSON *text*.  Each is parsed once into a ``VARIANT`` with
``try_parse_json`` (malformed text, including truncated payloads, becomes
NULL instead of failing the job) and every field is read from the variant.

Two read modes exist:

* ``scalar``: the value as text when it is a string, number or boolean;
  NULL when it is absent, JSON null, an object or an array.
* ``json_text``: the value serialised back to JSON.  Strings keep their
  quotes and a JSON null is the text ``null``, so a key holding null still
  counts as present.

``integer`` accepts only whole decimal numbers that fit in 64 bits, whether
logged as a JSON number or as text such as ``"812"``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse objects that repeat a key, which is valid JSON; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def enclose(col: Column | str) -> Column:
    """JSON text parsed as the first of two array elements, for :func:`enclosed` to take out.

    Spark's parser stops after the first value and ignores what follows it.
    The second element is the text's own hash: anything after the value, or a
    second value, leaves the hash out of its place.
    """
    text = col if isinstance(col, Column) else F.col(col)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def enclosed(pair: Column, col: Column | str) -> Column:
    """The value of the text ``col`` from what :func:`enclose` made of it; NULL when the text does not parse.

    Put ``pair`` into a projection of its own: both reads of it then share one parse.
    """
    return F.when(F.try_variant_get(pair, "$[1]", "long") == F.xxhash64(col), F.try_variant_get(pair, "$[0]", "variant"))


def parse(col: Column | str) -> Column:
    """Parse JSON text into a variant; NULL when the text does not parse."""
    return enclosed(enclose(col), col)


def _sub(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def scalar(v: Column, path: str) -> Column:
    """Text of a string, number or boolean at ``path``; otherwise NULL."""
    sub = _sub(v, path)
    # The type name's first letter: O for OBJECT, A for ARRAY, V for a JSON null.
    kind = F.substring(F.schema_of_variant(sub), 1, 1)
    return F.when(~kind.isin("O", "A", "V"), F.try_variant_get(sub, "$", "string"))


def integer(v: Column, path: str) -> Column:
    """A whole number fitting 64 bits at ``path`` (JSON number or numeric text).

    A JSON number counts only when written as an integer literal (the
    variant types it as an integer); ``812.0`` or ``1e3`` do not, just as the
    text ``"812.5"`` does not.
    """
    sub = _sub(v, path)
    kind = F.schema_of_variant(sub)
    text = F.try_variant_get(sub, "$", "string")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), text.try_cast("long"))
            .when((kind == F.lit("STRING")) & text.rlike(_WHOLE_NUMBER), text.try_cast("long")))


def json_text(v: Column, path: str) -> Column:
    """JSON serialisation of the value at ``path``; NULL only when absent."""
    return F.to_json(_sub(v, path))


def first_json(v: Column, paths: list[str]) -> Column:
    """JSON of the first present key among ``paths`` (JSON null counts as present)."""
    return F.coalesce(*[json_text(v, p) for p in paths])


def whole_json(v: Column) -> Column:
    """The whole payload as JSON text; NULL when it did not parse."""
    return F.to_json(v)
