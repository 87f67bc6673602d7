"""Raw CSV exports held as lines: layout detection, parsing, validation and typing.

The input is one row per text line (``file_id``, ``line_no``, ``line``), line 1 being the
header. Everything per file (header, delimiter, column positions) is reduced to one small
row per file by aggregates, joined back to the lines, and every line is then split in the
JVM with regular expressions. No file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.functions.csv import field_value, header_names, raw_fields, raw_fields_by
from pnlspark.functions.numbers import is_plain_number
from pnlspark.functions.times import parse_year_first
from pnlspark.schema import EXPORT_COLUMNS, EXPORT_TYPES, NUMERIC_COLUMNS, REQUIRED_COLUMNS

# Delimiters the upload tries: ';' first, ',' when ';' gives fewer than two fields.
DELIMITERS = (";", ",")


def has_text(line: Column) -> Column:
    """A line has text unless it is empty or only spaces and tabs (such lines are skipped)."""
    return line.rlike(r"[^ \t]")


def _pos(name: str) -> str:
    return f"_pos_{name}"


def _layout_from_header(headers: DataFrame, delimiter: Column) -> DataFrame:
    names = F.when(delimiter == ";", header_names(F.col("header"), ";")).otherwise(
        header_names(F.col("header"), ",")
    )
    out = headers.withColumn("delimiter", delimiter).withColumn("columns", names)
    out = out.withColumn("n_columns", F.size("columns").cast("int"))
    return out.withColumns({_pos(c): F.array_position(F.col("columns"), F.lit(c)).cast("int") for c in EXPORT_COLUMNS})


def _headers(lines: DataFrame) -> DataFrame:
    first = lines.where(has_text(F.col("line"))).groupBy("file_id").agg(F.min(F.struct("line_no", "line")).alias("_h"))
    return first.select("file_id", F.col("_h.line_no").alias("header_no"), F.col("_h.line").alias("header"))


def detect_layout(lines: DataFrame, sep: str | None = None) -> DataFrame:
    """Per file with a line of text: ``header_no``, ``header``, ``delimiter``, ``columns``
    (names exactly as written, quotes removed), ``n_columns`` and the 1-based position of
    every export column (0 when absent).

    The header is the first line with text. Without ``sep`` the delimiter is ';' when the
    header splits into at least two fields by ';', else ','; with ``sep`` it is fixed.
    """
    headers = _headers(lines)
    if sep is None:
        delimiter = F.when(F.size(raw_fields(F.col("header"), ";")) >= 2, F.lit(";")).otherwise(F.lit(","))
        return _layout_from_header(headers, delimiter)
    out = headers.withColumn("delimiter", F.lit(sep)).withColumn("columns", header_names(F.col("header"), sep))
    out = out.withColumn("n_columns", F.size("columns").cast("int"))
    return out.withColumns({_pos(c): F.array_position(F.col("columns"), F.lit(c)).cast("int") for c in EXPORT_COLUMNS})


def split_lines(lines: DataFrame, layout: DataFrame, sep: str | None = None) -> DataFrame:
    """Every data line (after the header, with text) with its raw ``_fields``, field count
    ``_n`` and its file's layout columns."""
    data = lines.join(layout.drop("header"), "file_id").where((F.col("line_no") > F.col("header_no")) & has_text(F.col("line")))
    fields = raw_fields(F.col("line"), sep) if sep is not None else raw_fields_by(F.col("line"), F.col("delimiter"), DELIMITERS)
    return data.withColumn("_fields", fields).withColumn("_n", F.size("_fields"))


def _named_fields(split: DataFrame) -> list[Column]:
    out = []
    for c in EXPORT_COLUMNS:
        pos = F.col(_pos(c))
        value = F.when((pos > 0) & (pos <= F.col("_n")), field_value(F.try_element_at(F.col("_fields"), pos)))
        out.append(value.alias(c))
    return out


def parse_lines(lines: DataFrame, layout: DataFrame, sep: str | None = None, keep_layout: bool = False) -> DataFrame:
    """Kept data lines split into the export columns as text.

    A line with more fields than its header is skipped; one with fewer keeps its missing
    trailing fields null. Missing-value tokens become null. A column the header lacks is
    null. With ``keep_layout`` the per-file position columns stay on the rows.
    """
    split = split_lines(lines, layout, sep).where(F.col("_n") <= F.col("n_columns"))
    extra = [F.col(_pos(c)) for c in EXPORT_COLUMNS] if keep_layout else []
    return split.select("file_id", "line_no", *_named_fields(split), *extra)


def line_counts(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Per file with a header: data lines, kept, skipped (too many fields) and padded (too few)."""
    split = split_lines(lines, layout)
    counts = split.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("_n") > F.col("n_columns")).alias("skipped"),
        F.count_if(F.col("_n") < F.col("n_columns")).alias("padded"),
    )
    out = layout.select("file_id").join(counts, "file_id", "left")
    dl = F.coalesce(F.col("data_lines"), F.lit(0)).cast("long")
    sk = F.coalesce(F.col("skipped"), F.lit(0)).cast("long")
    return out.select(
        "file_id", dl.alias("data_lines"), (dl - sk).alias("kept"), sk.alias("skipped"),
        F.coalesce(F.col("padded"), F.lit(0)).cast("long").alias("padded"),
    )


def missing_required(columns: Column) -> Column:
    """Required names absent from ``columns``, sorted by code point and joined with ', ';
    null when none is missing."""
    missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), columns))
    return F.when(F.size(missing) > 0, F.array_join(missing, ", "))


def validate_columns(layout: DataFrame) -> DataFrame:
    """(file_id, ok, missing) per file with a header."""
    return layout.select("file_id", missing_required(F.col("columns")).alias("missing")).select(
        "file_id", F.col("missing").isNull().alias("ok"), "missing"
    )


def bad_number(parsed: DataFrame) -> Column:
    """True when a numeric export column holds text that is not a plain decimal number."""
    out = F.lit(False)
    for c in NUMERIC_COLUMNS:
        out = out | (F.col(c).isNotNull() & ~is_plain_number(F.col(c)))
    return out


def upload_outcomes(lines: DataFrame, uploads: DataFrame, layout: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file with lines: whether it loads and, if not, why; checks in order, first
    failure wins: 'not_csv', 'empty', 'missing_columns' (with ``missing``), 'bad_number'."""
    files = lines.select("file_id").distinct()
    names = uploads.select("file_id", "file_name")
    bad = parsed.groupBy("file_id").agg(F.bool_or(bad_number(parsed)).alias("_bad"))
    checks = layout.select("file_id", missing_required(F.col("columns")).alias("_missing"), F.lit(True).alias("_has_header"))
    out = files.join(names, "file_id", "left").join(checks, "file_id", "left").join(bad, "file_id", "left")
    reason = (
        F.when(~F.lower(F.coalesce(F.col("file_name"), F.lit(""))).endswith(".csv"), F.lit("not_csv"))
        .when(F.col("_has_header").isNull(), F.lit("empty"))
        .when(F.col("_missing").isNotNull(), F.lit("missing_columns"))
        .when(F.coalesce(F.col("_bad"), F.lit(False)), F.lit("bad_number"))
    )
    return out.select(
        "file_id",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(reason == "missing_columns", F.col("_missing")).alias("missing"),
    )


def _to_long(text: Column) -> Column:
    return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,8)").cast("bigint"))


def conform_rows(parsed_with_layout: DataFrame, file_accounts: DataFrame) -> DataFrame:
    """Type parsed rows to the export schema and add the optional columns a file lacks:
    Comment '' and Lots and Strategy null. ``account_id`` comes from ``file_accounts``
    (file_id, account_id), the uploads table or a sized copy of it."""
    typed = []
    for c in EXPORT_COLUMNS:
        text = F.col(c)
        t = EXPORT_TYPES[c]
        if c == "Ticket":
            v = _to_long(text)
        elif t.simpleString() == "string":
            v = text
        else:
            v = text.try_cast(t)
        if c == "Comment":
            v = F.when(F.col(_pos(c)) == 0, F.lit("")).otherwise(v)
        typed.append(v.alias(c))
    accounts = file_accounts.select("file_id", "account_id")
    return parsed_with_layout.select("file_id", "line_no", *typed).join(accounts, "file_id", "left").select(
        "file_id", "line_no", "account_id", *EXPORT_COLUMNS
    )


def load_fixed_sep(lines: DataFrame, sep: str = ",") -> DataFrame:
    """The plain loader: every file split by ``sep`` (header too), no validation or
    cleaning; OpenTime and CloseTime typed, other fields left as text."""
    layout = detect_layout(lines, sep=sep)
    parsed = parse_lines(lines, layout, sep=sep)
    return parsed.select(
        "file_id", "line_no", "Ticket", "Symbol",
        parse_year_first(F.col("OpenTime")).alias("OpenTime"),
        parse_year_first(F.col("CloseTime")).alias("CloseTime"),
        "Profit", "Comment",
    )
