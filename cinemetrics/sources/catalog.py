"""Decode landed catalog lines into film records and quarantine the rest.

Every landed line gets exactly one status:

* ``blank``        the line is empty or only white space;
* ``undecodable``  it is not exactly one JSON object, or one of the twelve
                   film fields holds an array or object;
* ``incomplete``   it decodes, but one of the twelve fields is absent or null;
* ``complete``     a usable film record.

Reading never fails on a bad line; the statuses feed the rejects table and the
per-file load audit, and only complete records reach the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions import jsonline
from cinemetrics.schema import CATALOG_FIELDS

STATUS_BLANK = "blank"
STATUS_UNDECODABLE = "undecodable"
STATUS_INCOMPLETE = "incomplete"
STATUS_COMPLETE = "complete"


def decode_catalog(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the twelve text fields to each landed catalog line.

    Fields are NULL unless the line is accepted.  A string value is kept
    unescaped and unchanged; a bare number or boolean becomes its literal text.
    The steps are separate projections, so each parse and type lookup runs
    once per row and field.
    """
    cols = lines.columns
    parsed = lines.select(*cols, jsonline.parse_object(F.col("line"), CATALOG_FIELDS).alias("_j"))
    typed = parsed.select(
        *cols, "_j", *[jsonline.variant_type("_j", f).alias(f"_t_{f}") for f in CATALOG_FIELDS]
    )
    types = {f: f"_t_{f}" for f in CATALOG_FIELDS}
    typed = typed.withColumn("_written", jsonline.written_numbers("line", "_j", types))
    nested = " OR ".join(jsonline.nested_sql(f"_t_{f}") for f in CATALOG_FIELDS)
    staged = typed.select(
        *cols,
        (jsonline.parsed_ok("_j") & ~F.expr(nested)).alias("_ok"),
        *[jsonline.scalar_text("_j", f"_t_{f}", f, "_written").alias(f) for f in CATALOG_FIELDS],
    )
    present = " AND ".join(f"`{f}` IS NOT NULL" for f in CATALOG_FIELDS)
    status = (
        F.when(jsonline.is_blank("line"), STATUS_BLANK)
        .when(~(F.col("_ok") & jsonline.single_object_shape("line")), STATUS_UNDECODABLE)
        .when(~F.expr(present), STATUS_INCOMPLETE)
        .otherwise(STATUS_COMPLETE)
    )
    staged = staged.withColumn("_status", status)
    keep = F.col("_status").isin(STATUS_INCOMPLETE, STATUS_COMPLETE)
    return emit_decoded(staged, cols, {f: F.when(keep, F.col(f)) for f in CATALOG_FIELDS})


def emit_decoded(df: DataFrame, passthrough, fields: dict) -> DataFrame:
    """Project the decoded row through a one-element ``inline``.

    The generator output is opaque to predicate pushdown and constraint
    inference, so a later filter on ``status`` stays above the decoding
    instead of being rewritten into the two dozen field expressions (whose
    aliased constraints would otherwise grow exponentially at planning time).
    """
    row = F.struct(F.col("_status").alias("status"), *[c.alias(n) for n, c in fields.items()])
    return df.select(*passthrough, F.inline(F.array(row)))


def catalog_records(decoded: DataFrame) -> DataFrame:
    """One row per accepted line: line id, the twelve fields, and ``complete``."""
    return decoded.where(F.col("status").isin(STATUS_INCOMPLETE, STATUS_COMPLETE)).select(
        "line_id", *CATALOG_FIELDS, (F.col("status") == STATUS_COMPLETE).alias("complete")
    )


def complete_records(decoded: DataFrame) -> DataFrame:
    """Film records with all twelve fields present (empty strings count as present)."""
    return decoded.where(F.col("status") == STATUS_COMPLETE)


def catalog_rejects(decoded: DataFrame) -> DataFrame:
    """Quarantine table: every line that is not a complete record, with its reason."""
    return decoded.where(F.col("status") != STATUS_COMPLETE).select(
        "line_id", "src_file", "line_no", "line", F.col("status").alias("reason")
    )


def catalog_load_audit(decoded: DataFrame) -> DataFrame:
    """Per landed file: lines, and how many were blank, undecodable, incomplete or complete."""
    s = F.col("status")
    return decoded.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == STATUS_BLANK, 1)).alias("blank"),
        F.count(F.when(s == STATUS_UNDECODABLE, 1)).alias("undecodable"),
        F.count(F.when(s == STATUS_INCOMPLETE, 1)).alias("incomplete"),
        F.count(F.when(s == STATUS_COMPLETE, 1)).alias("complete"),
    )


def repeated_lines(decoded: DataFrame) -> DataFrame:
    """Accepted line texts that occur in two or more rows, with copies and files.

    Rows are counted by a hash of the text, first per file and then over all
    files, so no group grows with its copies; only repeated texts are fetched.
    """
    accepted = decoded.where(F.col("status").isin(STATUS_INCOMPLETE, STATUS_COMPLETE))
    hashed = accepted.select(F.sha2("line", 256).alias("hash"), "src_file", "line")
    per_file = hashed.groupBy("hash", "src_file").agg(F.count(F.lit(1)).alias("n"))
    repeated = (
        per_file.groupBy("hash")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )
    texts = hashed.join(repeated, "hash").groupBy("hash", "copies", "files").agg(F.min("line").alias("line"))
    return texts.select("line", "copies", "files")
