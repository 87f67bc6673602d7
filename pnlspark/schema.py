"""Column names and fixed value lists of the trade journal."""

from pyspark.sql import types as T

# Columns an export must carry to be loaded, matched exactly (case and spaces matter).
REQUIRED_COLUMNS = ("Ticket", "Symbol", "Type", "OpenPrice", "ClosePrice", "OpenTime", "CloseTime", "Profit")

# Every column of a broker export that the journal reads, in export-schema order.
EXPORT_COLUMNS = (
    "Ticket", "Symbol", "Type", "Lots", "OpenPrice", "ClosePrice", "OpenTime", "CloseTime",
    "Profit", "Commission", "Swap", "Comment", "Strategy",
)

# Export columns that must hold a plain decimal number when present.
NUMERIC_COLUMNS = ("Ticket", "OpenPrice", "ClosePrice", "Profit", "Lots", "Commission", "Swap")

# Field texts read as missing values (the customary CSV missing-value tokens).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The trade table's display columns, in display order.
TABLE_COLUMNS = (
    "Ticket", "Symbol", "Type", "Lots", "OpenPrice", "ClosePrice", "Profit", "Commission", "Swap",
    "Result", "Strategy", "Comment", "OpenTime", "CloseTime", "Duration_Hours",
)

# Number of named strategy slots a user can fill.
SLOT_COUNT = 4

UNLABELED = "Unlabeled"
WIN, LOSS, NEUTRAL = "Win", "Loss", "Neutral"

PROFIT_TYPE = T.DecimalType(24, 8)

EXPORT_TYPES = {
    "Ticket": T.LongType(),
    "Symbol": T.StringType(),
    "Type": T.StringType(),
    "Lots": T.DoubleType(),
    "OpenPrice": T.DoubleType(),
    "ClosePrice": T.DoubleType(),
    "OpenTime": T.StringType(),
    "CloseTime": T.StringType(),
    "Profit": PROFIT_TYPE,
    "Commission": T.DoubleType(),
    "Swap": T.DoubleType(),
    "Comment": T.StringType(),
    "Strategy": T.StringType(),
}

# Columns of a cleaned and tagged journal row, in output order.
JOURNAL_COLUMNS = (
    "file_id", "line_no", "account_id", "Ticket", "Symbol", "Type", "Lots", "OpenPrice",
    "ClosePrice", "OpenTime", "CloseTime", "Profit", "Commission", "Swap", "Comment", "Strategy",
    "Dir", "Duration_Hours", "Duration_Days", "Result",
)


# Schemas of the input tables. Reading with a known schema skips a footer-reading job per
# table and fails early when a table does not have the expected columns.
TABLE_SCHEMAS = {
    "uploads": "file_id BIGINT, account_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ",
    "export_lines": "file_id BIGINT, line_no INT, line STRING",
    "trade_exports": (
        "file_id BIGINT, line_no INT, account_id BIGINT, Ticket BIGINT, Symbol STRING, Type STRING, "
        "Lots DOUBLE, OpenPrice DOUBLE, ClosePrice DOUBLE, OpenTime STRING, CloseTime STRING, "
        "Profit DECIMAL(24,8), Commission DOUBLE, Swap DOUBLE, Comment STRING, Strategy STRING"
    ),
    "strategy_slots": "account_id BIGINT, saved_at TIMESTAMP_NTZ, slot INT, name STRING",
    "trade_edits": (
        "edit_id BIGINT, batch_id BIGINT, account_id BIGINT, edited_at TIMESTAMP_NTZ, Ticket BIGINT, "
        "Strategy STRING, Comment STRING, ProfitStr STRING"
    ),
    "accounts": "account_id BIGINT, handle STRING, server STRING, currency STRING, created_at TIMESTAMP_NTZ",
}
