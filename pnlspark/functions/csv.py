"""CSV record splitting as column expressions.

A record is split by one delimiter character with '"' quoting: a quoted field may hold
the delimiter, and a doubled quote inside quotes stands for one quote. Splitting runs in
the JVM through ``regexp_extract_all``, so no Python touches the lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pnlspark.schema import NULL_TOKENS


def _class_escape(ch: str) -> str:
    if len(ch) != 1:
        raise ValueError(f"delimiter must be one character, got {ch!r}")
    return "\\" + ch if not ch.isalnum() else ch


# A quoted field. Its repeats give nothing back, so long fields need no deep recursion.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def field_pattern(delimiter: str) -> str:
    """Regex whose group 1 captures each raw field that follows a ``delimiter``."""
    d = _class_escape(delimiter)
    return rf"{d}({QUOTED}|[^{d}]*)"


def raw_fields(line: Column, delimiter: str) -> Column:
    """Array of the record's raw fields, quotes still on.

    A delimiter is put in front of the record, so that every field, an empty first one
    too, is matched with the delimiter before it.
    """
    return F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(field_pattern(delimiter)), 1)


def raw_fields_by(line: Column, delimiter: Column, delimiters=(";", ",")) -> Column:
    """Like :func:`raw_fields` with a per-row delimiter drawn from ``delimiters``."""
    expr = None
    for d in delimiters:
        branch = raw_fields(line, d)
        expr = F.when(delimiter == d, branch) if expr is None else expr.when(delimiter == d, branch)
    return expr


def unquote(field: Column) -> Column:
    """Text of a raw field: outer quotes removed and doubled quotes collapsed."""
    quoted = field.rlike(rf"\A{QUOTED}\z")
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def field_value(field: Column) -> Column:
    """Text of a raw field, or null when it is one of the missing-value tokens."""
    text = unquote(field)
    return F.when(~text.isin(*NULL_TOKENS), text)


def header_names(line: Column, delimiter: str) -> Column:
    """Column names of a header record, quotes removed, case and spaces kept."""
    return F.transform(raw_fields(line, delimiter), unquote)
