"""Decode landed rating lines into (movie, rate, timeStamp, uid) ratings.

A line is valid when it is exactly one JSON object (as for catalog lines) and:

* ``movie`` and ``timeStamp`` are present, not null, and scalar (a bare number
  stands for its literal text);
* ``rate`` is absent or null (0.0), or a decimal number, bare or quoted;
* ``uid`` is absent or null (0), or a number, bare or quoted, whose value is a
  whole number in the 32-bit signed range (``12.0`` and ``1e3`` pass).

Invalid lines are dropped silently from the ratings and land in the rejects
table with reason ``blank``, ``undecodable`` or ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import jsonline
from cinemetrics.sources.catalog import emit_decoded
from cinemetrics.schema import RATING_FIELDS

STATUS_BLANK = "blank"
STATUS_UNDECODABLE = "undecodable"
STATUS_INVALID = "invalid"
STATUS_VALID = "valid"

# Text accepted as a number when a rate or uid is given as a JSON string.
_NUMBER_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_WHOLE_TEXT = r"^[+-]?[0-9]*(?:\.0*)?\z"
_INT_MIN = -2147483648
_INT_MAX = 2147483647

# A flat object of plain values: text without escapes, and numbers that a double or an int holds exactly.
# The four groups hold the last value of each field, text with the quote before it; a field that is absent leaves none.
_TEXT = r'"[^"\\\x00-\x1f]*+'
_WHOLE = r"[1-9][0-9]{0,8}"
_DECIMAL = rf"(?:0|{_WHOLE})(?:\.[0-9]{{1,6}})?"
_PLAIN_LINE = (
    r"^\{(?:(?:"
    rf'"movie":({_TEXT}(?=")|{_WHOLE}(?!"))'
    rf'|"rate":("{_DECIMAL}(?=")|{_DECIMAL}(?!"))'
    rf'|"timeStamp":({_TEXT}(?=")|{_WHOLE}(?!"))'
    rf'|"uid":("(?:0|{_WHOLE})(?=")|(?:0|{_WHOLE})(?!"))'
    rf'|"(?!(?:movie|rate|timeStamp|uid|_corrupt)"){_TEXT[1:]}":(?:{_TEXT}(?=")|{_WHOLE}(?!"))'
    r')"?+(?:,(?=")|(?=\})))++\}\z'
)


def plain_values() -> Column:
    """Values of a plain line, behind an empty first item; NULL for all other lines."""
    mark = "\x01"  # plain text has no control characters
    marked = f"regexp_replace(line, {jsonline.sql_str(_PLAIN_LINE)}, '{mark}$1{mark}$2{mark}$3{mark}$4')"
    return F.expr(
        f"aggregate(array({marked}), CAST(NULL AS ARRAY<STRING>), (z, m) ->"
        f" IF(startswith(m, '{mark}') AND startswith(line, '{{'), split(m, '{mark}'), NULL))"
    )


def _numeric_sql(parsed: str, type_col: str, field: str, default: str) -> str:
    """SQL: double value of a number given bare or inside a string; ``default`` if absent or null.

    NULL for any other JSON value (text that is not a number, a boolean, an
    array or an object).
    """
    v = f"{parsed}.`{field}`"
    return (
        f"CASE WHEN {type_col} IS NULL OR {type_col} = 'VOID' THEN CAST({default} AS DOUBLE)"
        f" WHEN {type_col} = 'STRING' THEN"
        f"   IF(CAST({v} AS STRING) RLIKE {jsonline.sql_str(_NUMBER_TEXT)},"
        f"      try_cast(CAST({v} AS STRING) AS DOUBLE), NULL)"
        f" WHEN {type_col} = 'BOOLEAN' OR startswith({type_col}, 'ARRAY')"
        f"   OR startswith({type_col}, 'OBJECT') THEN NULL"
        f" ELSE CAST({v} AS DOUBLE) END"
    )


def decode_ratings(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the decoded rating fields to each landed rating line.

    Most lines are flat objects of plain values.  One pattern tells them and takes their fields, in a fraction
    of the time; all other lines are parsed, and the type of every value is looked up.
    """
    cols = lines.columns
    parsed = lines.select(*cols, plain_values().alias("_p"))
    parsed = parsed.select(*cols, "_p", F.when(F.col("_p").isNull(), F.col("line")).alias("_rest"))
    parsed = parsed.select("*", jsonline.parse_object(F.col("_rest"), RATING_FIELDS).alias("_j"))
    typed = parsed.select(
        *cols, "_p", "_rest", "_j", *[jsonline.variant_type("_j", f).alias(f"_t_{f}") for f in RATING_FIELDS]
    )
    texts = {"movie": "_t_movie", "timeStamp": "_t_timeStamp"}
    # A nested value with repeated keys does not parse as VARIANT; the line still is an object, an invalid one.
    as_text = F.when(F.col("_rest").isNotNull() & ~jsonline.parsed_ok("_j"), jsonline.parses_as_json_text(F.col("_rest"), RATING_FIELDS))
    typed = typed.select("*", jsonline.written_numbers("_rest", "_j", texts).alias("_written"), as_text.alias("_as_text"))

    def either(place: int, kind: str, absent: str, of_rest: Column) -> Column:
        value = f"IF(_p[{place}] = '', {absent}, CAST(trim(LEADING '\"' FROM _p[{place}]) AS {kind}))"
        return F.when(F.col("_p").isNotNull(), F.expr(value)).otherwise(of_rest)

    staged = typed.select(
        *cols,
        "_p",
        "_rest",
        (F.col("_p").isNotNull() | jsonline.parsed_ok("_j")).alias("_ok"),
        "_as_text",
        either(1, "STRING", "NULL", jsonline.scalar_text("_j", "_t_movie", "movie", "_written")).alias("movie"),
        either(3, "STRING", "NULL", jsonline.scalar_text("_j", "_t_timeStamp", "timeStamp", "_written")).alias("timeStamp"),
        either(2, "DOUBLE", "0D", F.expr(_numeric_sql("_j", "_t_rate", "rate", "0.0"))).alias("rate"),
        F.expr(_numeric_sql("_j", "_t_uid", "uid", "0")).alias("_uid_d"),
        F.expr("IF(_t_uid IS NULL OR _t_uid = 'VOID', '0', CAST(_j.uid AS STRING))").alias("_uid_text"),
    )
    # A double can hide a small fraction, so digits after the point must all be zero
    # unless an exponent moves the point.
    uid = F.expr(
        f"CASE WHEN _uid_d BETWEEN {_INT_MIN} AND {_INT_MAX} AND _uid_d = floor(_uid_d)"
        f" AND (_uid_text RLIKE {jsonline.sql_str(_WHOLE_TEXT)} OR _uid_text RLIKE '[eE]')"
        " THEN CAST(_uid_d AS INT) END"
    )
    staged = staged.withColumn("uid", either(4, "INT", "0", uid))
    valid = F.expr(
        "_ok AND movie IS NOT NULL AND timeStamp IS NOT NULL AND rate IS NOT NULL AND uid IS NOT NULL"
    )
    status = (
        F.when(F.col("_p").isNotNull(), F.when(valid, STATUS_VALID).otherwise(STATUS_INVALID))
        .when(jsonline.is_blank("_rest"), STATUS_BLANK)
        .when(~(F.col("_ok") | F.col("_as_text")) | ~jsonline.single_object_shape("_rest"), STATUS_UNDECODABLE)
        .when(valid, STATUS_VALID)
        .otherwise(STATUS_INVALID)
    )
    staged = staged.withColumn("_status", status)
    ok = F.col("_status") == STATUS_VALID
    fields = {c: F.when(ok, F.col(c)) for c in ("movie", "rate", "timeStamp", "uid")}
    return emit_decoded(staged, cols, fields)


def rating_records(decoded: DataFrame) -> DataFrame:
    """Valid ratings, one per landed row (a row stored twice gives two)."""
    return decoded.where(F.col("status") == STATUS_VALID).select(
        "line_id", "movie", "rate", "timeStamp", "uid"
    )


def rating_rejects(decoded: DataFrame) -> DataFrame:
    """Quarantine table: every landed row that is not a valid rating, with its reason."""
    return decoded.where(F.col("status") != STATUS_VALID).select(
        "line_id", "src_file", "line_no", "line", F.col("status").alias("reason")
    )


def rating_load_audit(decoded: DataFrame) -> DataFrame:
    """Per landed file: lines, and how many were blank, undecodable, invalid or valid."""
    s = F.col("status")
    return decoded.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == STATUS_BLANK, 1)).alias("blank"),
        F.count(F.when(s == STATUS_UNDECODABLE, 1)).alias("undecodable"),
        F.count(F.when(s == STATUS_INVALID, 1)).alias("invalid"),
        F.count(F.when(s == STATUS_VALID, 1)).alias("valid"),
    )
