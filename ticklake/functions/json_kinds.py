"""Fields and value kinds found in JSON texts whose fields aren't known beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.codec import is_json_object

NULL, STRING, INTEGER, NUMBER, BOOLEAN, OTHER = "null", "string", "integer", "number", "boolean", "other"


def explode_fields(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """One row per top-level field of each JSON object in ``text``: ``keep``, ``field`` and ``kind``.

    Texts that aren't exactly one JSON object give none. Of a repeated name the last value counts. An
    ``integer`` is written without fraction or exponent and fits 64 bits; other numbers are ``number``.
    """
    parsed = df.select(*keep, F.when(is_json_object(F.col(text)), F.try_parse_json(text)).alias("_object"))
    fields = parsed.lateralJoin(df.sparkSession.tvf.variant_explode(F.col("_object").outer()))
    kind = F.schema_of_variant("value")
    return fields.select(
        *keep, F.col("key").alias("field"),
        F.when(kind == "VOID", NULL).when(kind == "STRING", STRING).when(kind == "BIGINT", INTEGER)
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), NUMBER).when(kind == "BOOLEAN", BOOLEAN).otherwise(OTHER).alias("kind"),
    )


def summarise_fields(fields: DataFrame, *by: str) -> DataFrame:
    """Per field: how many objects have it, with which kinds of value, and the column type that holds them all."""
    count = lambda *kinds: F.count(F.when(F.col("kind").isin(*kinds), 1))
    filled = count(STRING, INTEGER, NUMBER, BOOLEAN, OTHER)
    column_type = (
        F.when(filled == 0, F.lit(None).cast("string")).when(count(INTEGER) == filled, "bigint")
        .when(count(INTEGER, NUMBER) == filled, "double").when(count(BOOLEAN) == filled, "boolean").otherwise("string")
    )
    return fields.groupBy(*by, "field").agg(
        F.count("*").alias("records"), count(NULL).alias("nulls"), count(STRING).alias("strings"),
        count(INTEGER, NUMBER).alias("numbers"), count(BOOLEAN, OTHER).alias("others"), column_type.alias("column_type"),
    )
