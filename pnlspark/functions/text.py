"""String expressions: Unicode-aware stripping, digit tests and slot-number matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: the Unicode White_Space property plus the
# four ASCII information separators (U+001C to U+001F).
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"

# A word character for slot matching: a letter or number of any script, or '_'.
_WORD = r"[\p{L}\p{N}_]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included); null stays null.

    Spark's ``trim`` removes only the space character, so a regex is used instead.
    """
    return F.regexp_replace(col, F.lit(_STRIP_PATTERN), F.lit(""))


def is_all_decimal_digits(col: Column) -> Column:
    """True when the text is one or more decimal digits of any script (Unicode Nd)."""
    return col.rlike(r"\A\p{Nd}+\z")


def slot_number_pattern(slot: int) -> str:
    """Regex matching the ASCII digit ``slot`` standing alone as a word.

    No word character may touch it on either side, so 'lot 1.5', '[1]' and '#1' match
    while '12', 's1' and 'é1' do not.
    """
    return rf"(?<!{_WORD}){int(slot)}(?!{_WORD})"


def contains_slot_number(col: Column, slot: int) -> Column:
    return col.rlike(slot_number_pattern(slot))


def digit_label(value: Column) -> Column:
    """Display label of a strategy value: 'Strategy N' for an all-digit value, else the value."""
    return F.when(is_all_decimal_digits(value), F.concat(F.lit("Strategy "), value)).otherwise(value)
