"""Number tests and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point and fraction,
# optional exponent. No thousands separator, decimal comma or surrounding space.
PLAIN_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

# 'nan' in any case with an optional sign: the text a missing profit is displayed as.
NAN_TEXT = r"^\s*[+-]?(?i:nan)\s*$"

# A decimal number as Python's float() reads it, white space around it allowed.
LOOSE_NUMBER = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def is_plain_number(text: Column) -> Column:
    return text.rlike(PLAIN_NUMBER)


def dollars(amount: Column) -> Column:
    """'$' then the amount with thousands separators and two decimals, sign after the '$'
    ('$-1,234.50'); a null amount prints '$nan'.

    The exact value of the double is rounded, half to even, like Python's format. From 2**43
    on a double is a whole number of 1/512 at most, so its decimal text would lose digits:
    the whole part and the fraction are then written separately.
    """
    value = amount.cast("double")
    size = F.abs(value)
    whole = F.floor(size)
    cents = F.rint((size - whole) * 100).cast("long")
    units = whole.cast("decimal(20,0)") + F.floor(cents / 100)
    split = F.concat(F.when(value < 0, "-").otherwise(""), F.format_number(units, 0), F.lit("."), F.lpad((cents % 100).cast("string"), 2, "0"))
    text = F.when((size >= 2.0**43) & (size < 2.0**62), split).otherwise(F.format_number(value, 2))
    return F.when(value.isNull(), F.lit("$nan")).otherwise(F.concat(F.lit("$"), text))


def hours_text(hours: Column) -> Column:
    """Hours with one decimal and an 'h' suffix ('2.5h', '-1.0h'); '' when null."""
    return F.when(hours.isNull(), F.lit("")).otherwise(
        F.concat(F.call_function("format_number", hours.cast("double"), F.lit("0.0")), F.lit("h"))
    )
