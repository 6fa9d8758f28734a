"""Typed reading of stored game-search answers.

An answer body is usable when it is a JSON object with a numeric ``count``
and an array ``results``. Each element of ``results`` is read on its own into
typed fields; a missing key, a JSON null or a value of the wrong form makes
that one field NULL and leaves the others intact (Spark's JSON reader returns
partial results per field).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope of an answer: only the keys the warehouse reads, elements kept as text.
ANSWER_SCHEMA = "struct<count:double, results:array<string>>"
# Fields of one hit, typed as the games table needs them.
HIT_SCHEMA = ("struct<id:bigint, slug:string, name:string, released:string, "
              "rating:decimal(38,18), ratings_count:int>")
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_answer(body: Column) -> Column:
    """Struct (count, results) of a body; NULL when it is not usable.

    The body is read as the only element of an array, so that text after the
    object makes it unreadable instead of being passed over.
    """
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{ANSWER_SCHEMA}>", STRICT)
    return F.when(body.rlike(r"^\s*\{") & (F.size(alone) == 1), F.get(alone, F.lit(0)))


def _only_text(hit_text: Column, hit: Column, key: str) -> Column:
    """Field ``key`` if the answer gives it as text, not as a number or an object."""
    value = F.try_variant_get(F.try_parse_json(hit_text), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", hit.getField(key))


def parse_hit(hit_text: Column) -> Column:
    """Typed struct of one hit element given as JSON text."""
    h = F.from_json(hit_text, HIT_SCHEMA)
    released = h.getField("released")
    return F.struct(
        h.getField("id").alias("id"),
        _only_text(hit_text, h, "slug").alias("slug"),
        _only_text(hit_text, h, "name").alias("name"),
        F.when(released.rlike(DATE_SHAPE), released.try_cast("date")).alias("released"),
        h.getField("rating").try_cast("decimal(10,4)").alias("rating"),
        h.getField("ratings_count").alias("ratings_count"),
    )
