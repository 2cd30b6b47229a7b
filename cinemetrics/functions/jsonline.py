"""Decode one JSON object per text line with built-in Spark expressions.

A line is accepted when, ignoring white space around it, it is exactly one JSON
object (field names may be unquoted) with nothing after it.  ``from_json``
does the parsing, into VARIANT fields so that the JSON type of every value is
known; it stops at the end of the first value, so a structural check on the
line (string literals blanked, then bracket depth tracked) rejects trailing
junk such as ``{...} x`` or ``{...}}``.

Expressions are written as Spark SQL text: each is parsed once on the JVM, and
everything runs there per row, with no Python involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options: strict JSON except that field names may be unquoted.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# A JSON string literal, written with possessive quantifiers so that very long
# values cannot overflow the regex engine's stack.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
JSON_BLANK = r"^[ \t\r\n]*\z"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def sql_str(s: str) -> str:
    """A Spark SQL raw string literal holding ``s`` exactly."""
    if "'" in s:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + s + "'"


def variant_struct_ddl(fields: Iterable[str]) -> str:
    cols = ", ".join(f"`{f}`: VARIANT" for f in fields)
    return f"STRUCT<{cols}, `_corrupt`: STRING>"


def parse_object(line: Column, fields: Iterable[str]) -> Column:
    """``from_json`` of the line into a struct of VARIANT fields plus ``_corrupt``."""
    return F.from_json(line, variant_struct_ddl(fields), JSON_OPTIONS)


def text_struct_ddl(fields: Iterable[str]) -> str:
    cols = ", ".join(f"`{f}`: STRING" for f in fields)
    return f"STRUCT<{cols}, `_corrupt`: STRING>"


def parses_as_json_text(line: Column, fields: Iterable[str]) -> Column:
    """The line parses as an object when values are read as plain text.

    Used only for lines the VARIANT parse rejected: VARIANT refuses an object
    value whose keys repeat, which JSON itself allows.
    """
    # Callers exclude blank lines, so a NULL struct does not occur here.
    return F.from_json(line, text_struct_ddl(fields), JSON_OPTIONS)["_corrupt"].isNull()


def parsed_ok(parsed: str = "_j") -> Column:
    """The line parsed as an object (first value only; see :func:`single_object_shape`)."""
    return F.expr(f"{parsed} IS NOT NULL AND {parsed}._corrupt IS NULL")


def is_blank(line: str = "line") -> Column:
    """True for an empty line or one made only of JSON white space."""
    return F.expr(f"{line} RLIKE {sql_str(JSON_BLANK)}")


def single_object_shape(line: str = "line") -> Column:
    """True when the line's first JSON value is an object that ends the line.

    String literals are blanked first, so brackets inside text do not count.
    The remaining brackets must open with ``{`` and never return to depth 0
    before the last one, and only white space may follow the last ``}``.
    Only structural characters survive in the bracket string, so the depth
    scan is short even for lines with very long text values.
    """
    skeleton = f"regexp_replace({line}, {sql_str(STRING_LITERAL)}, '\"\"')"
    brackets = f"regexp_replace(skel, {sql_str(r'[^\[\]{}]')}, '')"
    depth = (
        "aggregate(slice(split(b, ''), 1, greatest(length(b) - 1, 1)),"
        " named_struct('d', 0, 'ok', true),"
        " (acc, c) -> named_struct("
        "   'd', acc.d + IF(c IN ('{', '['), 1, -1),"
        "   'ok', acc.ok AND acc.d + IF(c IN ('{', '['), 1, -1) > 0),"
        " acc -> acc.ok)"
    )
    ends = sql_str(r"^[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*\z")
    # Fast path: a flat object whose text holds no brackets opens and closes the line with its only two.
    flat = f"{line} RLIKE {sql_str(r'^[ \t\r\n]*\{[^{}\[\]]*+\}[ \t\r\n]*\z')}"
    # Otherwise bind the skeleton and the bracket string once each through
    # one-element arrays and scan the depth.
    full = (
        f"aggregate(array({skeleton}), false, (z, skel) ->"
        f"  skel RLIKE {ends} AND"
        f"  aggregate(array({brackets}), false, (z2, b) -> startswith(b, '{{') AND {depth}))"
    )
    return F.expr(f"CASE WHEN {flat} THEN true ELSE {full} END")


def variant_type(parsed: str, field: str) -> Column:
    """``schema_of_variant`` of one parsed field; NULL when the key is absent."""
    return F.expr(f"schema_of_variant({parsed}.`{field}`)")


def is_number_sql(type_col: str) -> str:
    """SQL: the value is a bare number."""
    return (
        f"coalesce(NOT ({type_col} IN ('STRING', 'VOID', 'BOOLEAN')"
        f" OR startswith({type_col}, 'ARRAY') OR startswith({type_col}, 'OBJECT')), false)"
    )


def written_numbers(line: str, parsed: str, type_cols: dict[str, str]) -> Column:
    """The fields of ``type_cols`` as text, with every bare number as it is written in the line.

    The line is parsed once more with its bare numbers in quotes, which keeps each literal at any depth.
    Only lines that need it are: a whole number other than 0 is written in one way only, so for lines
    without other numbers in these fields the result is NULL.
    """
    unclear = " OR ".join(
        f"({is_number_sql(t)} AND ({t} <> 'BIGINT' OR {parsed}.`{f}`::STRING = '0'))" for f, t in type_cols.items()
    )
    # A mark that no JSON text holds goes around numbers, and twice behind text values, where it is dropped again.
    mark = "\x01"
    found = f"({STRING_LITERAL})|(?<=[:,\\[ \\t\\r\\n])({JSON_NUMBER})(?=[ \\t\\r\\n]*+[,\\]}}])"
    marked = f"regexp_replace({line}, {sql_str(found)}, '$1{mark}$2{mark}')"
    quoted = f"translate(replace({marked}, '{mark}{mark}', ''), '{mark}', '\"')"
    return F.when(F.expr(unclear), F.from_json(F.expr(quoted), text_struct_ddl(type_cols), JSON_OPTIONS))


def scalar_text(parsed: str, type_col: str, field: str, written: str) -> Column:
    """Text of a scalar value: a string unescaped, a number or boolean as written.

    NULL for an absent key, JSON null, an array or an object.  ``written`` holds :func:`written_numbers`.
    """
    v = f"CAST({parsed}.`{field}` AS STRING)"
    return F.expr(
        f"CASE WHEN {type_col} IN ('STRING', 'BOOLEAN') THEN {v}"
        f" WHEN {is_number_sql(type_col)} THEN coalesce({written}.`{field}`, {v}) END"
    )


def nested_sql(type_col: str) -> str:
    """SQL: the value is an array or an object."""
    return f"coalesce(startswith({type_col}, 'ARRAY') OR startswith({type_col}, 'OBJECT'), false)"
