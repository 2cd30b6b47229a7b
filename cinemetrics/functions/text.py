"""Text parsing expressions for catalog fields: lists, running time, popularity.

Each helper returns Spark SQL text over a column name, so a whole derivation
is parsed once on the JVM; the ``*_col`` wrappers give ready Columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetrics.functions.jsonline import sql_str

POPULARITY_PATTERN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?([万亿]?)\z"


def _regex_literal(sep: str) -> str:
    """A Java regex matching ``sep`` literally.

    A single ordinary character stays bare, so ``split`` keeps Java's fast
    path that needs no pattern compilation.
    """
    if len(sep) == 1 and sep not in ".$|()[]{}^?*+\\":
        return sep
    return r"\Q" + sep + r"\E"


def tokens_sql(s: str, sep: str = ",") -> str:
    """Split a separated list the way the catalog defines it.

    Trailing separators are removed, then the rest is split on the separator:
    an empty string is one empty token, a string of separators has no tokens,
    leading and inner empty tokens stay, and nothing is trimmed.
    """
    q = _regex_literal(sep)
    rest = f"regexp_replace({s}, {sql_str('(?:' + q + ')+' + chr(92) + 'z')}, '')"
    return (
        f"CASE WHEN {s} = '' THEN array('')"
        f" WHEN {rest} = '' THEN CAST(array() AS ARRAY<STRING>)"
        f" ELSE split({rest}, {sql_str(q)}, -1) END"
    )


def runtime_bucket_sql(play_time: str) -> str:
    """First two colon-separated parts of the running time, joined by a colon.

    Trailing colons are removed first; with fewer than two parts the result is
    NULL.  The parts are kept as text, so ``1:30`` and ``01:30`` differ.
    """
    rest = f"regexp_replace({play_time}, {sql_str(r':+\z')}, '')"
    head = f"regexp_extract({rest}, {sql_str(r'^([^:]*:[^:]*)')}, 1)"
    return f"CASE WHEN contains({rest}, ':') THEN {head} END"


def popularity_sql(hot: str) -> str:
    """Numeric popularity of a ``hot`` text, truncated toward zero.

    Accepted: an optional sign, ASCII digits, an optional point with ASCII
    digits, and an optional final 万 (10^4) or 亿 (10^8), with nothing else.
    The value is built as exact decimal text (integer digits followed by the
    first 0, 4 or 8 fraction digits), so no floating point or rounding is
    involved; anything else, or a value outside BIGINT, is NULL.
    """
    p = sql_str(POPULARITY_PATTERN)
    sign = f"regexp_extract({hot}, {p}, 1)"
    whole = f"regexp_extract({hot}, {p}, 2)"
    frac = f"regexp_extract({hot}, {p}, 3)"
    unit = f"regexp_extract({hot}, {p}, 4)"
    shift = f"CASE {unit} WHEN '万' THEN 4 WHEN '亿' THEN 8 ELSE 0 END"
    # rpad both pads and cuts: it keeps exactly ``shift`` fraction digits.
    digits = f"concat({sign}, {whole}, rpad({frac}, {shift}, '0'))"
    return f"CASE WHEN {hot} RLIKE {p} THEN try_cast({digits} AS BIGINT) END"


def tokens(name: str) -> Column:
    return F.expr(tokens_sql(name))


def runtime_bucket(play_time: str) -> Column:
    return F.expr(runtime_bucket_sql(play_time))


def popularity(hot: str) -> Column:
    return F.expr(popularity_sql(hot))


def in_list_sql(values) -> str:
    """SQL list of string literals for an IN test."""
    return ", ".join(sql_str(v) for v in values) if values else "NULL"
