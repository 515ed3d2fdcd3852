"""Typed fields and a display label from an employee's JSON profile document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _typed(doc: Column, path: str, kinds: tuple[str, ...], target: str) -> Column:
    value = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(value).isin(*kinds), F.try_variant_get(doc, path, target))


def parse_profile(text: str | Column) -> Column:
    """Struct of first_name, last_name, likes_chinese_food, number_of_displays, is_valid.

    A document is valid when it parses as one JSON object with nothing after it; a field that is missing,
    null or of another JSON type is null. Strings are kept exactly as stored.
    """
    raw = F.col(text) if isinstance(text, str) else text
    # The parser stops after the first value, so text behind it shows only inside brackets and braces.
    listed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"document":'), raw, F.lit("}")))
    doc = F.try_variant_get(listed, "$[0]", "variant")
    alone = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    valid = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & alone, F.lit(False))
    doc = F.when(valid, doc)
    return F.struct(
        _typed(doc, "$.firstName", ("STRING",), "string").alias("first_name"),
        _typed(doc, "$.lastName", ("STRING",), "string").alias("last_name"),
        _typed(doc, "$.likesChineseFood", ("BOOLEAN",), "boolean").alias("likes_chinese_food"),
        _typed(doc, "$.numberOfDisplays", INTEGER_TYPES, "int").alias("number_of_displays"),
        valid.alias("is_valid"))


def profile_label(first: Column, last: Column, likes: Column, displays: Column) -> Column:
    """'<first> <last> likes Chinese food and uses <n + 1> displays for coding.';
    null when a name or the display count is null."""
    taste = F.when(likes, F.lit(" likes Chinese food")).otherwise(F.lit(" doesn't like Chinese food"))
    return F.concat(first, F.lit(" "), last, taste, F.lit(" and uses "),
                    (displays.cast("long") + 1).cast("string"), F.lit(" displays for coding."))


# Reference SQL (DuckDB) of the profile fields and label.
PROFILE_JSON_PARSE_SQL = """
WITH valid AS (
  SELECT empl_id, CAST(prfl_json AS JSON) AS j FROM employee
  WHERE json_valid(prfl_json) AND json_type(CASE WHEN json_valid(prfl_json) THEN prfl_json END) = 'OBJECT'
), parsed AS (
  SELECT empl_id,
    CASE WHEN json_type(j, '$.firstName') = 'VARCHAR' THEN json_extract_string(j, '$.firstName') END AS first_name,
    CASE WHEN json_type(j, '$.lastName') = 'VARCHAR' THEN json_extract_string(j, '$.lastName') END AS last_name,
    CASE WHEN json_type(j, '$.likesChineseFood') = 'BOOLEAN'
         THEN CAST(json_extract(j, '$.likesChineseFood') AS BOOLEAN) END AS likes_chinese_food,
    CASE WHEN json_type(j, '$.numberOfDisplays') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.numberOfDisplays') AS INTEGER) END AS number_of_displays,
    true AS is_valid
  FROM valid
)
SELECT * FROM parsed
UNION ALL
SELECT empl_id, NULL, NULL, NULL, NULL, false FROM employee WHERE empl_id NOT IN (SELECT empl_id FROM valid)
"""

PROFILE_LABEL_SQL = f"""
SELECT empl_id, first_name || ' ' || last_name
  || CASE WHEN likes_chinese_food THEN ' likes Chinese food' ELSE ' doesn''t like Chinese food' END
  || ' and uses ' || CAST(CAST(number_of_displays AS BIGINT) + 1 AS VARCHAR) || ' displays for coding.' AS label
FROM ({PROFILE_JSON_PARSE_SQL})
"""
