"""Reading the JSON ``event_details`` of the clickstream.

Details are parsed once into a VARIANT with ``try_parse_json``: malformed
text gives NULL instead of failing the job. Keys are read case-sensitively
as text; a missing key, a JSON ``null`` or a document that is not an object
all give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import ColumnOrName, col

# Event types the reports look at, as the clickstream spells them.
SEARCH = "search"
VIEW_RECIPE = "view_recipe"
SAVE_RECIPE = "save_recipe"
ADD_TO_CART = "add_to_cart"


def _mark(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def parse_framed(c: ColumnOrName) -> Column:
    """The text parsed as the first element of an array, for :func:`unframed`.

    The parser ignores what comes after a document. A second element, a hash of
    the text that no text can hold itself, shows whether anything did. Of a key that
    repeats, the last value counts; Spark reads such details only under a
    setting of the session, which is made here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), col(c), F.lit(',"'), _mark(col(c)), F.lit('"]')))


def unframed(framed: ColumnOrName, c: ColumnOrName) -> Column:
    """The one JSON document that the text ``c`` holds; NULL if anything follows it."""
    alone = (F.try_variant_get(col(framed), "$[1]", "string") == _mark(col(c))) & \
        F.try_variant_get(col(framed), "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(col(framed), "$[0]", "variant"))


def parse_details(c: ColumnOrName) -> Column:
    """The one JSON document that the text holds; NULL if anything follows it."""
    return unframed(parse_framed(c), c)


def json_text(variant: ColumnOrName, key: str) -> Column:
    """Top-level ``key`` of a parsed document as text (strings unquoted)."""
    return F.try_variant_get(col(variant), f"$.{key}", "string")


def json_is_string(variant: ColumnOrName, key: str) -> Column:
    """True when top-level ``key`` holds a JSON string."""
    value = F.try_variant_get(col(variant), f"$.{key}", "variant")
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def is_json_object(text: ColumnOrName, variant: ColumnOrName) -> Column:
    """The text parsed and its first significant character opens an object."""
    return col(variant).isNotNull() & F.regexp_like(col(text), F.lit(r"^[ \t\n\r]*\{"))


def malformed_reason(text: ColumnOrName, variant: ColumnOrName) -> Column:
    """Why details cannot be used as an object; NULL when they can.

    'empty' for empty or white-space text, 'invalid_json' for text that does
    not parse, 'not_object' for valid JSON that is not an object.
    """
    t, v = col(text), col(variant)
    return (F.when(t.isNull() | F.regexp_like(t, F.lit(r"^\s*$")), F.lit("empty"))
            .when(v.isNull(), F.lit("invalid_json"))
            .when(~is_json_object(t, v), F.lit("not_object")))
