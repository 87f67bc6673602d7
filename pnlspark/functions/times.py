"""Parsing of export time texts into wall-clock timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-first layouts: yyyy-MM-dd, yyyy.MM.dd or yyyy/MM/dd (one separator, used twice),
# optionally followed by a space or 'T' and HH:mm, optionally :ss and a fraction.
YEAR_FIRST = (
    r"^(\d{4})([-./])(\d{1,2})\2(\d{1,2})"
    r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\z"
)


def parse_year_first(text: Column) -> Column:
    """TIMESTAMP_NTZ from a year-first time text; anything else, year 0000 and impossible
    dates give null.

    Each value is parsed on its own, so the layout of other rows plays no part. The date
    separators are rewritten to '-' and the result goes through ``try_cast``, which
    rejects impossible calendar dates such as 2023-02-30.
    """
    normalised = F.regexp_replace(text, F.lit(r"^(\d{4})[-./](\d{1,2})[-./](\d{1,2})"), F.lit("$1-$2-$3"))
    valid = text.rlike(YEAR_FIRST) & ~text.startswith("0000")
    return F.when(valid, normalised.try_cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from start to end (negative when end is earlier); null if either is."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)
