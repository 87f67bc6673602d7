"""DuckDB SQL stating what the journal jobs return, used to test them.

The statements read the input tables as views named ``uploads``, ``trade_exports``,
``export_lines``, ``strategy_slots`` and ``trade_edits``. They are written the direct way
(window ranks, range joins) rather than the way the Spark jobs scale, so a match shows the
two agree on meaning. Comparisons ignore row order.
"""

from __future__ import annotations

from pnlspark.schema import EXPORT_COLUMNS, NULL_TOKENS, NUMERIC_COLUMNS

# White space as Python's str.strip() sees it, as an RE2 character class.
_WS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
# A word character for slot matching: a letter or number of any script, or '_'.
_NOT_WORD = r"[^\p{L}\p{N}_]"

_TIME_TAIL = r"([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?"
_YEAR_FIRST = "|".join(rf"\d{{4}}{sep}\d{{1,2}}{sep}\d{{1,2}}{_TIME_TAIL}" for sep in ("-", r"\.", "/"))


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_YEAR_FIRST}') AND NOT starts_with({col}, '0000') "
        f"THEN TRY_CAST(regexp_replace({col}, '^(\\d{{4}})[-./](\\d{{1,2}})[-./](\\d{{1,2}})', '\\1-\\2-\\3') "
        f"AS TIMESTAMP) END"
    )


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _slot_match(k: int) -> str:
    return f"regexp_matches(Comment, '(^|{_NOT_WORD}){k}({_NOT_WORD}|$)')"


_DETECT = (
    "CASE "
    + " ".join(f"WHEN s{k} <> '' AND {_slot_match(k)} THEN s{k}" for k in range(1, 5))
    + " ELSE 'Unlabeled' END"
)
_ANY_NAMED = "(s1 <> '' OR s2 <> '' OR s3 <> '' OR s4 <> '')"
_RESULT = (
    "CASE WHEN contains(lower(coalesce(Comment, '')), '[tp]') OR Profit > 0 THEN 'Win' "
    "WHEN contains(lower(coalesce(Comment, '')), '[sl]') OR Profit < 0 THEN 'Loss' ELSE 'Neutral' END"
)

# Slot names in force at each upload, and the export rows cleaned into journal rows.
JOURNAL_CTES = f"""
rows_ AS (SELECT DISTINCT * FROM trade_exports),
saves AS (
  SELECT account_id, saved_at,
         {", ".join(f"coalesce(max(CASE WHEN slot = {k} THEN {_strip("coalesce(name, '')")} END), '') AS s{k}" for k in range(1, 5))}
  FROM strategy_slots GROUP BY account_id, saved_at
),
upload_slots AS (
  SELECT u.file_id, u.account_id,
         coalesce(s.s1, '') AS s1, coalesce(s.s2, '') AS s2, coalesce(s.s3, '') AS s3, coalesce(s.s4, '') AS s4
  FROM uploads u LEFT JOIN saves s ON s.account_id = u.account_id AND s.saved_at <= u.uploaded_at
  QUALIFY row_number() OVER (PARTITION BY u.file_id ORDER BY s.saved_at DESC NULLS LAST) = 1
),
complete AS (
  SELECT * FROM rows_
  WHERE Symbol IS NOT NULL AND Symbol <> '' AND OpenPrice IS NOT NULL AND ClosePrice IS NOT NULL
),
survivors AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY file_id, Ticket ORDER BY line_no) = 1
),
timed_rows AS (
  SELECT * REPLACE ({_ts("OpenTime")} AS OpenTime, {_ts("CloseTime")} AS CloseTime) FROM survivors
),
journal AS (
  SELECT r.file_id, r.line_no, r.account_id, r.Ticket, r.Symbol, r.Type, r.Lots, r.OpenPrice, r.ClosePrice,
         r.OpenTime, r.CloseTime, r.Profit, r.Commission, r.Swap, r.Comment,
         CASE WHEN {_ANY_NAMED} THEN {_DETECT} ELSE coalesce(r.Strategy, 'Unlabeled') END AS Strategy,
         CASE WHEN r.Type = 'BUY' THEN 1 WHEN r.Type = 'SELL' THEN -1 ELSE 0 END AS Dir,
         date_diff('microsecond', r.OpenTime, r.CloseTime) / 3600000000.0 AS Duration_Hours,
         date_diff('microsecond', r.OpenTime, r.CloseTime) / 3600000000.0 / 24.0 AS Duration_Days,
         {_RESULT} AS Result
  FROM timed_rows r LEFT JOIN upload_slots us USING (file_id)
),
timed AS (SELECT * FROM journal WHERE CloseTime IS NOT NULL),
files AS (SELECT DISTINCT file_id FROM trade_exports)
"""


def _q(body: str, ctes: str = JOURNAL_CTES) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


_KPI_SELECT = """
  count(j.file_id) AS total_trades,
  count(*) FILTER (WHERE Result = 'Win') AS wins,
  count(*) FILTER (WHERE Result = 'Loss') AS losses,
  CASE WHEN count(j.file_id) = 0 THEN 0.0
       ELSE (count(*) FILTER (WHERE Result = 'Win'))::DOUBLE / count(j.file_id) * 100 END AS win_rate,
  coalesce(sum(Profit)::DOUBLE, 0.0) AS net_pl,
  CASE WHEN count(j.file_id) = 0 THEN 0.0 ELSE sum(Profit)::DOUBLE / count(Profit) END AS avg_trade,
  coalesce(sum(Profit) FILTER (WHERE Profit > 0)::DOUBLE / count(*) FILTER (WHERE Profit > 0), 0.0) AS avg_win,
  coalesce(sum(Profit) FILTER (WHERE Profit < 0)::DOUBLE / count(*) FILTER (WHERE Profit < 0), 0.0) AS avg_loss
"""

JOURNAL_TRADES = _q("SELECT * FROM journal")

DROP_INCOMPLETE_TRADES = _q("SELECT file_id, line_no, Ticket FROM complete")

DEDUPE_TICKETS = _q("SELECT file_id, line_no, Ticket FROM survivors")

PARSE_TRADE_TIMES = _q(f"SELECT file_id, line_no, {_ts('OpenTime')} AS OpenTime, {_ts('CloseTime')} AS CloseTime FROM rows_")

TRADE_DIRECTION = _q("SELECT file_id, line_no, CASE WHEN Type = 'BUY' THEN 1 WHEN Type = 'SELL' THEN -1 ELSE 0 END AS Dir FROM rows_")

HOLDING_DURATION = _q(
    f"""
SELECT file_id, line_no,
       date_diff('microsecond', {_ts('OpenTime')}, {_ts('CloseTime')}) / 3600000000.0 AS Duration_Hours,
       date_diff('microsecond', {_ts('OpenTime')}, {_ts('CloseTime')}) / 3600000000.0 / 24.0 AS Duration_Days
FROM rows_
"""
)

CLASSIFY_OUTCOME = _q(f"SELECT file_id, line_no, {_RESULT} AS Result FROM rows_")

OUTCOME_FROM_SIGN = _q(
    "SELECT file_id, line_no, CASE WHEN Profit > 0 THEN 'Win' WHEN Profit < 0 THEN 'Loss' ELSE 'Neutral' END AS Result FROM rows_"
)

SLOTS_IN_FORCE = _q(
    """
SELECT file_id, slot, name, name <> '' AS named FROM (
  SELECT file_id, 1 AS slot, s1 AS name FROM upload_slots UNION ALL
  SELECT file_id, 2, s2 FROM upload_slots UNION ALL
  SELECT file_id, 3, s3 FROM upload_slots UNION ALL
  SELECT file_id, 4, s4 FROM upload_slots)
"""
)

DETECT_STRATEGY = _q(f"SELECT r.file_id, r.line_no, {_DETECT} AS detected FROM rows_ r LEFT JOIN upload_slots USING (file_id)")

ASSIGN_STRATEGY = _q(
    f"""
SELECT r.file_id, r.line_no,
       CASE WHEN {_ANY_NAMED} THEN {_DETECT} ELSE coalesce(r.Strategy, 'Unlabeled') END AS Strategy
FROM rows_ r LEFT JOIN upload_slots USING (file_id)
"""
)

PROFIT_FACTOR = _q(
    """
SELECT file_id, count(*) AS total_trades, coalesce(sum(Profit)::DOUBLE, 0.0) AS net_profit,
       CASE WHEN coalesce(sum(Profit) FILTER (WHERE Profit < 0), 0) <> 0
            THEN coalesce(sum(Profit) FILTER (WHERE Profit > 0), 0)::DOUBLE / abs(sum(Profit) FILTER (WHERE Profit < 0)::DOUBLE)
            WHEN coalesce(sum(Profit) FILTER (WHERE Profit > 0), 0) > 0 THEN 'Infinity'::DOUBLE
            ELSE 0.0 END AS profit_factor
FROM rows_ GROUP BY file_id
"""
)

CLEANING_REJECTS = _q(
    """
SELECT r.file_id, r.line_no, r.Ticket,
       CASE WHEN r.Symbol IS NULL OR r.Symbol = '' OR r.OpenPrice IS NULL OR r.ClosePrice IS NULL
            THEN 'incomplete' ELSE 'duplicate_ticket' END AS reason
FROM rows_ r ANTI JOIN survivors s ON s.file_id = r.file_id AND s.line_no = r.line_no
"""
)

TIMED_TRADES = _q("SELECT file_id, line_no, Ticket, CloseTime, Profit, Result, Strategy FROM timed")

KPI_SUMMARY = _q(f"SELECT f.file_id, {_KPI_SELECT} FROM files f LEFT JOIN journal j USING (file_id) GROUP BY f.file_id")

WIN_LOSS_SPLIT = _q(
    """
SELECT f.file_id, count(*) FILTER (WHERE Result = 'Win') AS wins, count(*) FILTER (WHERE Result = 'Loss') AS losses,
  CASE WHEN count(*) FILTER (WHERE Result IN ('Win', 'Loss')) = 0 THEN 0.0
       ELSE (count(*) FILTER (WHERE Result = 'Win'))::DOUBLE / count(*) FILTER (WHERE Result IN ('Win', 'Loss')) * 100 END AS win_pct,
  CASE WHEN count(*) FILTER (WHERE Result IN ('Win', 'Loss')) = 0 THEN 0.0
       ELSE (count(*) FILTER (WHERE Result = 'Loss'))::DOUBLE / count(*) FILTER (WHERE Result IN ('Win', 'Loss')) * 100 END AS loss_pct
FROM files f LEFT JOIN journal j USING (file_id) GROUP BY f.file_id
"""
)

FILTER_OUTCOME = _q("SELECT file_id, line_no, Ticket, Symbol, Strategy, Result, Profit FROM journal WHERE Result = 'Win'")

FILTER_SYMBOLS = _q(
    "SELECT file_id, line_no, Ticket, Symbol, Strategy, Result, Profit FROM journal WHERE Symbol IN ('EURUSD', 'XAUUSD')"
)

FILTER_STRATEGIES = _q(
    "SELECT file_id, line_no, Ticket, Symbol, Strategy, Result, Profit FROM journal WHERE Strategy IN ('Trend', 'Unlabeled')"
)

FILTERED_KPIS = _q(
    f"SELECT f.file_id, {_KPI_SELECT} FROM files f LEFT JOIN (SELECT * FROM journal WHERE Symbol = 'EURUSD') j "
    "USING (file_id) GROUP BY f.file_id"
)

KPIS_BY_SYMBOL = _q(f"SELECT j.file_id, Symbol, {_KPI_SELECT} FROM journal j GROUP BY j.file_id, Symbol")

KPIS_BY_STRATEGY = _q(f"SELECT j.file_id, Strategy, {_KPI_SELECT} FROM journal j GROUP BY j.file_id, Strategy")

SYMBOL_OPTIONS = _q(
    """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY symbol)::INTEGER AS position, symbol
FROM (SELECT DISTINCT file_id, Symbol AS symbol FROM journal WHERE Symbol IS NOT NULL)
"""
)

_LABEL = "CASE WHEN regexp_full_match(value, '\\p{Nd}+') THEN 'Strategy ' || value ELSE value END"

STRATEGY_OPTIONS = _q(
    f"""
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY value)::INTEGER AS position, value,
       {_LABEL} AS label
FROM (SELECT DISTINCT file_id, Strategy AS value FROM journal WHERE Strategy IS NOT NULL)
"""
)

_CATALOG_CTES = f"""
tier1 AS (
  SELECT file_id, 1 AS tier, min(line_no) AS ord, value, {_LABEL} AS label
  FROM (SELECT file_id, line_no, {_strip('Strategy')} AS value FROM journal WHERE Strategy IS NOT NULL)
  WHERE value <> '' GROUP BY file_id, value
),
tier2 AS (
  SELECT f.file_id, 2 AS tier, slot AS ord, name AS value, name AS label
  FROM files f JOIN (
    SELECT file_id, 1 AS slot, s1 AS name FROM upload_slots UNION ALL SELECT file_id, 2, s2 FROM upload_slots
    UNION ALL SELECT file_id, 3, s3 FROM upload_slots UNION ALL SELECT file_id, 4, s4 FROM upload_slots
  ) s USING (file_id) WHERE name <> ''
),
tier3 AS (
  SELECT file_id, 3 AS tier, k AS ord, k::VARCHAR AS value, 'Strategy ' || k::VARCHAR AS label
  FROM files, range(1, 5) t(k)
),
entries AS (SELECT * FROM tier1 UNION ALL SELECT * FROM tier2 UNION ALL SELECT * FROM tier3)"""

STRATEGY_CATALOG = _q(
    """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY ord, value)::INTEGER AS position,
       value, label
FROM entries e WHERE tier = (SELECT min(tier) FROM entries e2 WHERE e2.file_id = e.file_id)
""",
    JOURNAL_CTES + "," + _CATALOG_CTES,
)


def _calendar(period: str, lo: str, hi: str) -> str:
    if period == "D":
        return f"SELECT file_id, unnest(generate_series({lo}, {hi}, INTERVAL 1 DAY))::DATE AS bucket FROM span"
    if period == "W":
        first = f"({lo} + ((7 - (isodow({lo}) - 1)) % 7) * INTERVAL 1 DAY)::DATE"
        return (
            f"SELECT file_id, unnest(CASE WHEN {first} <= {hi} THEN generate_series({first}, {hi}, INTERVAL 7 DAY) "
            f"ELSE [] END)::DATE AS bucket FROM span"
        )
    first = f"(CASE WHEN day({lo}) = 1 THEN {lo} ELSE date_trunc('month', {lo}) + INTERVAL 1 MONTH END)::DATE"
    return (
        f"SELECT file_id, unnest(CASE WHEN {first} <= {hi} THEN generate_series({first}, {hi}, INTERVAL 1 MONTH) "
        f"ELSE [] END)::DATE AS bucket FROM span"
    )


def _bucket(period: str, d: str = "CloseTime::DATE") -> str:
    if period == "D":
        return d
    if period == "W":
        return f"({d} + ((7 - (isodow({d}) - 1)) % 7) * INTERVAL 1 DAY)::DATE"
    return f"date_trunc('month', {d})::DATE"


def _pnl(period: str) -> str:
    return f"""
SELECT file_id, {_bucket(period)} AS bucket,
       coalesce(sum(Profit) FILTER (WHERE Result = 'Win')::DOUBLE, 0.0) AS win_pl,
       coalesce(sum(Profit) FILTER (WHERE Result = 'Loss')::DOUBLE, 0.0) AS loss_pl
FROM timed GROUP BY file_id, bucket
"""


_SPAN = """
span AS (
  SELECT file_id, min(CloseTime)::DATE AS lo,
         CASE WHEN max(CloseTime) = max(CloseTime)::DATE::TIMESTAMP THEN max(CloseTime)::DATE
              ELSE max(CloseTime)::DATE + 1 END AS hi
  FROM timed GROUP BY file_id
)"""

PNL_DAILY = _q(_pnl("D"))
PNL_WEEKLY = _q(_pnl("W"))
PNL_MONTHLY = _q(_pnl("M"))

PERIOD_CALENDAR = _q(
    f"""
SELECT file_id, 'D' AS period, bucket FROM ({_calendar("D", "lo", "hi")})
UNION ALL SELECT file_id, 'W', bucket FROM ({_calendar("W", "lo", "hi")})
UNION ALL SELECT file_id, 'M', bucket FROM ({_calendar("M", "lo", "hi")})
""",
    JOURNAL_CTES + "," + _SPAN,
)


def _evolution(period: str) -> str:
    return _q(
        f"""
SELECT c.file_id, c.bucket, coalesce(b.win_pl, 0.0) AS win_pl,
       CASE WHEN coalesce(b.loss_pl, 0.0) = 0 THEN 0.0 ELSE -abs(b.loss_pl) END AS loss_pl
FROM ({_calendar(period, "lo", "hi")}) c LEFT JOIN ({_pnl(period)}) b USING (file_id, bucket)
""",
        JOURNAL_CTES + "," + _SPAN,
    )


PROFIT_EVOLUTION_DAILY = _evolution("D")
PROFIT_EVOLUTION_WEEKLY = _evolution("W")
PROFIT_EVOLUTION_MONTHLY = _evolution("M")


def _unclipped(period: str) -> str:
    span = f"(SELECT file_id, min(bucket) AS lo, max(bucket) AS hi FROM ({_pnl(period)}) GROUP BY file_id)"
    cal = _calendar(period, "lo", "hi").replace("FROM span", f"FROM {span}")
    return f"""
SELECT c.file_id, '{period}' AS period, c.bucket, coalesce(b.win_pl, 0.0) AS win_pl,
       CASE WHEN coalesce(b.loss_pl, 0.0) = 0 THEN 0.0 ELSE -abs(b.loss_pl) END AS loss_pl
FROM ({cal}) c LEFT JOIN ({_pnl(period)}) b USING (file_id, bucket)
"""


PROFIT_EVOLUTION_UNCLIPPED = _q(" UNION ALL ".join(f"({_unclipped(p)})" for p in ("D", "W", "M")))

_DAILY = """
SELECT file_id, CloseTime::DATE AS day, Strategy, coalesce(sum(Profit), 0) AS pnl
FROM timed WHERE Strategy IS NOT NULL GROUP BY file_id, day, Strategy
"""

STRATEGY_DAILY_PNL = _q(f"SELECT file_id, day, Strategy, pnl::DOUBLE AS pnl FROM ({_DAILY})")

STRATEGY_CUMULATIVE_PNL = _q(
    f"""
SELECT file_id, day, Strategy,
       (sum(pnl) OVER (PARTITION BY file_id, Strategy ORDER BY day ROWS UNBOUNDED PRECEDING))::DOUBLE AS cum_pl
FROM ({_DAILY})
"""
)

_CURVES = f"""
SELECT g.file_id, g.day, g.Strategy,
       (SELECT coalesce(sum(Profit), 0) FROM timed t
        WHERE t.file_id = g.file_id AND t.Strategy = g.Strategy AND t.CloseTime::DATE <= g.day) AS cum
FROM (
  SELECT s.file_id, s.Strategy, unnest(generate_series(r.lo, r.hi, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT file_id, Strategy FROM ({_DAILY})) s
  JOIN (SELECT file_id, min(day) AS lo, max(day) AS hi FROM ({_DAILY}) GROUP BY file_id) r USING (file_id)
) g
"""

STRATEGY_EQUITY_CURVES = _q(f"SELECT file_id, day, Strategy, cum::DOUBLE AS cum_pl FROM ({_CURVES})")

EQUITY_ENTRY_SLICE = STRATEGY_EQUITY_CURVES

TOTAL_EQUITY_CURVE = _q(f"SELECT file_id, day, sum(cum)::DOUBLE AS total_pl FROM ({_CURVES}) GROUP BY file_id, day")

STRATEGY_RANKING = _q(
    """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY final DESC, Strategy)::INTEGER AS rank,
       Strategy, final::DOUBLE AS final_pl
FROM (SELECT file_id, Strategy, coalesce(sum(Profit), 0) AS final FROM timed WHERE Strategy IS NOT NULL
      GROUP BY file_id, Strategy)
"""
)

_BOX = """
vals AS (SELECT file_id, Strategy, Profit::DOUBLE AS v,
                row_number() OVER (PARTITION BY file_id, Strategy ORDER BY Profit) AS r,
                count(*) OVER (PARTITION BY file_id, Strategy) AS n
         FROM timed WHERE Profit IS NOT NULL),
hs AS (SELECT DISTINCT file_id, Strategy, n,
              least(greatest(n * 0.25 + 0.5, 1.0), n) AS h1,
              least(greatest(n * 0.5 + 0.5, 1.0), n) AS h2,
              least(greatest(n * 0.75 + 0.5, 1.0), n) AS h3
       FROM vals),
q AS (
  SELECT h.file_id, h.Strategy, h.n,
    max(v) FILTER (WHERE r = floor(h1)) + (h1 - floor(h1)) * (max(v) FILTER (WHERE r = least(floor(h1) + 1, h.n)) - max(v) FILTER (WHERE r = floor(h1))) AS q1,
    max(v) FILTER (WHERE r = floor(h2)) + (h2 - floor(h2)) * (max(v) FILTER (WHERE r = least(floor(h2) + 1, h.n)) - max(v) FILTER (WHERE r = floor(h2))) AS median,
    max(v) FILTER (WHERE r = floor(h3)) + (h3 - floor(h3)) * (max(v) FILTER (WHERE r = least(floor(h3) + 1, h.n)) - max(v) FILTER (WHERE r = floor(h3))) AS q3
  FROM hs h JOIN vals USING (file_id, Strategy) GROUP BY h.file_id, h.Strategy, h.n, h1, h2, h3
),
box AS (
  SELECT q.file_id, q.Strategy, q.n, q.q1, q.median, q.q3,
         least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
         greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker
  FROM q JOIN vals USING (file_id, Strategy) GROUP BY q.file_id, q.Strategy, q.n, q.q1, q.median, q.q3
)"""

PROFIT_DISTRIBUTION = _q("SELECT * FROM box", JOURNAL_CTES + "," + _BOX)

PROFIT_OUTLIERS = _q(
    """
SELECT t.file_id, t.line_no, t.Ticket, t.Strategy, t.Profit
FROM timed t JOIN box b USING (file_id, Strategy)
WHERE t.Profit IS NOT NULL AND (t.Profit::DOUBLE < b.lower_whisker OR t.Profit::DOUBLE > b.upper_whisker)
""",
    JOURNAL_CTES + "," + _BOX,
)

_HELD = "date_diff('microsecond', OpenTime, CloseTime)"

HOLDING_TIME_DISTRIBUTION = _q(
    """
SELECT file_id, Result, n, q1 / 3.6e9 AS q1, median / 3.6e9 AS median, q3 / 3.6e9 AS q3,
       lower_whisker / 3.6e9 AS lower_whisker, upper_whisker / 3.6e9 AS upper_whisker
FROM box
""",
    JOURNAL_CTES + "," + _BOX.replace("Strategy", "Result").replace("Profit", _HELD),
)

SYMBOL_RANKING = _q(
    """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY net DESC, Symbol)::INTEGER AS rank,
       Symbol, trades, net::DOUBLE AS net_pl
FROM (SELECT file_id, Symbol, count(*) AS trades, coalesce(sum(Profit), 0) AS net FROM timed GROUP BY file_id, Symbol)
"""
)

JOURNAL_DRAWDOWN = _q(
    """
SELECT file_id, max(fall)::DOUBLE AS max_drawdown,
       CASE WHEN max(fall) > 0 THEN min(day) FILTER (fall = deepest) END AS trough_day,
       max(total) FILTER (day = last)::DOUBLE AS final_pl
FROM (
  SELECT *, max(fall) OVER (PARTITION BY file_id) AS deepest, max(day) OVER (PARTITION BY file_id) AS last
  FROM (SELECT a.file_id, a.day, a.total, greatest(max(b.total), 0) - a.total AS fall
        FROM totals a JOIN totals b ON b.file_id = a.file_id AND b.day <= a.day GROUP BY a.file_id, a.day, a.total))
GROUP BY file_id
""",
    JOURNAL_CTES + """,
totals AS (
  SELECT file_id, day, (sum(pnl) OVER (PARTITION BY file_id ORDER BY day))::DECIMAL(38,8) AS total
  FROM (SELECT file_id, CloseTime::DATE AS day, coalesce(sum(Profit), 0) AS pnl FROM timed GROUP BY ALL)
)""",
)

TRADE_TABLE = _q(
    """
SELECT file_id, line_no, Ticket, Symbol, Type, Lots, OpenPrice, ClosePrice, Profit, Commission, Swap, Result,
       coalesce(Strategy, '') AS Strategy, Comment, OpenTime, CloseTime, Duration_Hours
FROM timed
"""
)

TRADE_STATEMENT = _q(
    """
SELECT file_id, line_no, Ticket, Symbol, Type, Lots, OpenPrice, ClosePrice, Profit, Commission, Swap, Result,
       coalesce(Strategy, '') AS Strategy, Comment, OpenTime, CloseTime, Duration_Hours,
       CASE WHEN Profit IS NULL THEN '$nan' ELSE '$' || format('{:,.2f}', Profit::DOUBLE) END AS ProfitStr,
       CASE WHEN Duration_Hours IS NULL THEN '' ELSE format('{:.1f}', Duration_Hours) || 'h' END AS Duration_HoursStr
FROM timed
"""
)

TRADE_PAGE = _q(
    """
SELECT * FROM (
  SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS position, line_no, Ticket, Symbol,
         Profit, Result, coalesce(Strategy, '') AS Strategy
  FROM timed)
WHERE position BETWEEN 11 AND 20
"""
)

ACCOUNT_TRADE_HISTORY = _q(
    """
SELECT account_id, Ticket, file_id, line_no, CloseTime, Profit, Result, Strategy, n_files FROM (
  SELECT j.*, count(*) OVER (PARTITION BY j.account_id, j.Ticket) AS n_files,
         row_number() OVER (PARTITION BY j.account_id, j.Ticket ORDER BY u.uploaded_at DESC, j.file_id DESC) AS rk
  FROM journal j JOIN uploads u USING (file_id) WHERE j.Ticket IS NOT NULL)
WHERE rk = 1
"""
)

TRADER_LEADERBOARD = _q(
    """
SELECT currency, row_number() OVER (PARTITION BY currency ORDER BY gross + costs DESC, account_id)::INTEGER AS rank,
       account_id, handle, trades, wins, losses, gross::DOUBLE AS gross_pl, costs::DOUBLE AS costs,
       (gross + costs)::DOUBLE AS net_pl
FROM (
  SELECT a.currency, a.account_id, a.handle, count(l.Ticket) AS trades,
         count(*) FILTER (l.Result = 'Win') AS wins, count(*) FILTER (l.Result = 'Loss') AS losses,
         coalesce(sum(l.Profit), 0) AS gross,
         coalesce(sum(l.Commission::DECIMAL(24,8)), 0) + coalesce(sum(l.Swap::DECIMAL(24,8)), 0) AS costs
  FROM accounts a LEFT JOIN (
    SELECT j.* FROM journal j JOIN uploads u USING (file_id) WHERE j.Ticket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY j.account_id, j.Ticket ORDER BY u.uploaded_at DESC, j.file_id DESC) = 1
  ) l ON l.account_id = a.account_id
  GROUP BY a.currency, a.account_id, a.handle)
"""
)

RESTORE_PROFIT = """
WITH e AS (
  SELECT *, regexp_replace(ProfitStr, '[$,]', '', 'g') AS txt FROM trade_edits
), f AS (
  SELECT *, regexp_full_match(txt, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') AS is_num,
            regexp_full_match(txt, '\\s*[+-]?(?i:nan)\\s*') AS is_nan
  FROM e
), b AS (
  SELECT batch_id, bool_or(ProfitStr IS NOT NULL) AS carries,
         bool_or(ProfitStr IS NOT NULL AND NOT is_num AND NOT is_nan) AS failed
  FROM f GROUP BY batch_id
)
SELECT edit_id, batch_id, Ticket,
       CASE WHEN NOT failed AND is_num THEN TRY_CAST(trim(txt) AS DOUBLE) END AS Profit, failed
FROM f JOIN b USING (batch_id) WHERE carries
"""


def _fields(d: str) -> str:
    return f"""regexp_extract_all('{d}' || h.line, '{d}("[^"]*(?:""[^"]*)*"|[^{d}]*)', 1)"""


# Header of each raw export (first line with text), its delimiter and column names.
_LAYOUT_CTES = f"""
lines AS (SELECT DISTINCT * FROM export_lines),
h AS (
  SELECT file_id, arg_min(line, line_no) AS line, min(line_no) AS header_no
  FROM lines WHERE regexp_matches(line, '[^ \\t]') GROUP BY file_id
),
d AS (
  SELECT file_id, header_no, CASE WHEN len({_fields(';')}) >= 2 THEN ';' ELSE ',' END AS delimiter,
         {_fields(';')} AS fs, {_fields(',')} AS fc
  FROM h
),
layout AS (
  SELECT file_id, header_no, delimiter,
         list_transform(CASE WHEN delimiter = ';' THEN fs ELSE fc END,
           lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END)
           AS columns
  FROM d
)"""

DETECT_EXPORT_LAYOUT = _q("SELECT file_id, delimiter, len(columns)::INTEGER AS n_columns, columns FROM layout", _LAYOUT_CTES)

VALIDATE_EXPORT_COLUMNS = _q(
    """
SELECT file_id, len(m) = 0 AS ok, CASE WHEN len(m) = 0 THEN NULL ELSE array_to_string(m, ', ') END AS missing
FROM (
  SELECT file_id,
         list_sort(list_filter(['Ticket', 'Symbol', 'Type', 'OpenPrice', 'ClosePrice', 'OpenTime', 'CloseTime', 'Profit'],
                               lambda c: NOT list_contains(columns, c))) AS m
  FROM layout)
""",
    _LAYOUT_CTES,
)

SKIP_BAD_LINES = _q(
    """
SELECT y.file_id, count(l.line_no) AS data_lines,
       count(l.line_no) - count(*) FILTER (WHERE l.n > len(y.columns)) AS kept,
       count(*) FILTER (WHERE l.n > len(y.columns)) AS skipped,
       count(*) FILTER (WHERE l.n < len(y.columns)) AS padded
FROM layout y LEFT JOIN (
  SELECT lines.file_id, lines.line_no,
         CASE WHEN y2.delimiter = ';'
              THEN len(regexp_extract_all(';' || lines.line, ';("[^"]*(?:""[^"]*)*"|[^;]*)', 1))
              ELSE len(regexp_extract_all(',' || lines.line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1)) END AS n
  FROM lines JOIN layout y2 USING (file_id)
  WHERE lines.line_no > y2.header_no AND regexp_matches(lines.line, '[^ \\t]')
) l USING (file_id)
GROUP BY y.file_id
""",
    _LAYOUT_CTES,
)

def _field(col: str) -> str:
    raw = f"CASE WHEN list_position(columns, '{col}') IS NOT NULL AND list_position(columns, '{col}') <= len(fs) THEN fs[list_position(columns, '{col}')] END"
    text = f"CASE WHEN regexp_full_match({raw}, '\"(?:[^\"]|\"\")*\"') THEN replace(({raw})[2:-2], '\"\"', '\"') ELSE {raw} END"
    tokens = ", ".join("'" + t + "'" for t in NULL_TOKENS)
    return f"CASE WHEN ({text}) IN ({tokens}) THEN NULL ELSE {text} END AS {col}"


_PARSED_CTE = f"""
split AS (
  SELECT lines.file_id, lines.line_no, y.columns,
         CASE WHEN y.delimiter = ';'
              THEN regexp_extract_all(';' || lines.line, ';("[^"]*(?:""[^"]*)*"|[^;]*)', 1)
              ELSE regexp_extract_all(',' || lines.line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1) END AS fs
  FROM lines JOIN layout y USING (file_id)
  WHERE lines.line_no > y.header_no AND regexp_matches(lines.line, '[^ \\t]')
),
parsed AS (
  SELECT file_id, line_no, {", ".join(_field(c) for c in EXPORT_COLUMNS)}
  FROM split WHERE len(fs) <= len(columns)
)"""

PARSE_EXPORT_LINES = _q(f"SELECT file_id, line_no, {', '.join(EXPORT_COLUMNS)} FROM parsed", _LAYOUT_CTES + "," + _PARSED_CTE)

_PLAIN = "'[+-]?(?:\\d+(?:\\.\\d*)?|\\.\\d+)(?:[eE][+-]?\\d+)?'"

_OUTCOME_CTES = f"""
bad AS (
  SELECT file_id, bool_or({" OR ".join(f"({c} IS NOT NULL AND NOT regexp_full_match({c}, {_PLAIN}))" for c in NUMERIC_COLUMNS)}) AS bad
  FROM parsed GROUP BY file_id
),
checks AS (
  SELECT f.file_id, u.file_name, y.file_id IS NOT NULL AS has_header,
         list_sort(list_filter(['Ticket', 'Symbol', 'Type', 'OpenPrice', 'ClosePrice', 'OpenTime', 'CloseTime', 'Profit'],
                               lambda c: NOT list_contains(y.columns, c))) AS m,
         coalesce(b.bad, false) AS bad
  FROM (SELECT DISTINCT file_id FROM export_lines) f
  LEFT JOIN uploads u USING (file_id) LEFT JOIN layout y USING (file_id) LEFT JOIN bad b USING (file_id)
),
outcomes AS (
  SELECT file_id, m, CASE WHEN NOT lower(coalesce(file_name, '')) LIKE '%.csv' THEN 'not_csv'
                          WHEN NOT has_header THEN 'empty'
                          WHEN len(m) > 0 THEN 'missing_columns'
                          WHEN bad THEN 'bad_number' END AS reason
  FROM checks
)"""

_RAW_CTES = _LAYOUT_CTES + "," + _PARSED_CTE + "," + _OUTCOME_CTES

UPLOAD_OUTCOMES = _q(
    """
SELECT file_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason = 'missing_columns' THEN array_to_string(m, ', ') END AS missing
FROM outcomes
""",
    _RAW_CTES,
)

# Parsed rows of accepted raw exports, typed to the export schema.
_CONFORMED_CTE = f"""
conformed AS (
  SELECT p.file_id, p.line_no, u.account_id,
         coalesce(TRY_CAST(p.Ticket AS BIGINT), TRY_CAST(TRY_CAST(p.Ticket AS DECIMAL(38,8)) AS BIGINT)) AS Ticket,
         p.Symbol, p.Type, TRY_CAST(p.Lots AS DOUBLE) AS Lots,
         TRY_CAST(p.OpenPrice AS DOUBLE) AS OpenPrice, TRY_CAST(p.ClosePrice AS DOUBLE) AS ClosePrice,
         p.OpenTime, p.CloseTime, TRY_CAST(p.Profit AS DECIMAL(24,8)) AS Profit,
         TRY_CAST(p.Commission AS DOUBLE) AS Commission, TRY_CAST(p.Swap AS DOUBLE) AS Swap,
         CASE WHEN list_position(y.columns, 'Comment') IS NULL THEN '' ELSE p.Comment END AS Comment,
         p.Strategy
  FROM parsed p
  JOIN outcomes o ON o.file_id = p.file_id AND o.reason IS NULL
  JOIN layout y ON y.file_id = p.file_id
  LEFT JOIN uploads u ON u.file_id = p.file_id
)"""

CONFORM_EXPORT_ROWS = _q("SELECT * FROM conformed", _RAW_CTES + "," + _CONFORMED_CTE)

INGEST_EXPORT_FILES = _q(
    "SELECT * FROM journal",
    _RAW_CTES + "," + _CONFORMED_CTE + "," + JOURNAL_CTES.replace(
        "rows_ AS (SELECT DISTINCT * FROM trade_exports)", "rows_ AS (SELECT * FROM conformed)", 1
    ),
)

# Journals of both kinds of uploads, and the uploads that became journals.
_ACCOUNT_CTES = f"""
journal AS (SELECT * FROM ({JOURNAL_TRADES}) UNION ALL BY NAME SELECT * FROM ({INGEST_EXPORT_FILES})),
loaded AS (
  SELECT * FROM uploads WHERE file_id IN (SELECT file_id FROM trade_exports)
     OR file_id IN (SELECT file_id FROM ({UPLOAD_OUTCOMES}) WHERE accepted)
),
versions AS (
  SELECT *, lead(uploaded_at) OVER w AS valid_to, lead(file_id) OVER w IS NULL AS is_current
  FROM loaded WINDOW w AS (PARTITION BY account_id ORDER BY uploaded_at, file_id)
),
owned AS (SELECT account_id, file_id, file_name, uploaded_at FROM versions WHERE is_current)
"""

JOURNAL_VERSIONS = _q(
    "SELECT account_id, file_id, file_name, uploaded_at AS valid_from, valid_to, is_current FROM versions", _ACCOUNT_CTES
)

CURRENT_JOURNALS = _q(
    """
SELECT o.account_id, o.file_id, o.file_name AS source_file, o.uploaded_at, count(j.file_id) AS n_trades
FROM owned o LEFT JOIN journal j USING (file_id) GROUP BY ALL
""",
    _ACCOUNT_CTES,
)

ACCOUNT_KPIS = _q(
    f"SELECT o.account_id, o.file_id, {_KPI_SELECT} FROM owned o LEFT JOIN journal j USING (file_id) GROUP BY o.account_id, o.file_id",
    _ACCOUNT_CTES,
)

ACCOUNT_MONTHLY_PNL = _q(
    """
SELECT o.account_id, date_trunc('month', CloseTime)::DATE AS month, count(*) AS trades,
       count(*) FILTER (Result = 'Win') AS wins, count(*) FILTER (Result = 'Loss') AS losses,
       coalesce(sum(Profit), 0)::DOUBLE AS net_pl
FROM owned o JOIN journal j USING (file_id) WHERE CloseTime IS NOT NULL GROUP BY 1, 2
""",
    _ACCOUNT_CTES,
)

PEAK_EXPOSURE = _q(
    """
, trades AS (
  SELECT j.account_id, OpenTime, CloseTime, CASE WHEN isnan(Lots) THEN 0 ELSE coalesce(Lots, 0) END::DECIMAL(24,8) AS lots
  FROM journal j JOIN uploads u USING (file_id) WHERE Ticket IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY j.account_id, Ticket ORDER BY u.uploaded_at DESC, j.file_id DESC) = 1
), held AS (
  SELECT a.account_id, a.OpenTime AS moment, count(*) AS n, sum(b.lots) AS lots
  FROM (SELECT DISTINCT account_id, OpenTime FROM trades WHERE CloseTime > OpenTime) a
  JOIN trades b ON a.account_id = b.account_id AND b.OpenTime <= a.OpenTime AND b.CloseTime > a.OpenTime
  GROUP BY 1, 2
)
SELECT account_id, max(n) AS max_trades, first(moment ORDER BY n DESC, moment) AS max_trades_at, max(lots)::DOUBLE AS max_lots FROM held GROUP BY account_id
"""
)

# Query name -> SQL, for the jobs with a statement above.
REFERENCE_SQL = {
    "journal_trades": JOURNAL_TRADES,
    "drop_incomplete_trades": DROP_INCOMPLETE_TRADES,
    "dedupe_tickets": DEDUPE_TICKETS,
    "parse_trade_times": PARSE_TRADE_TIMES,
    "trade_direction": TRADE_DIRECTION,
    "holding_duration": HOLDING_DURATION,
    "classify_outcome": CLASSIFY_OUTCOME,
    "outcome_from_sign": OUTCOME_FROM_SIGN,
    "slots_in_force": SLOTS_IN_FORCE,
    "detect_strategy": DETECT_STRATEGY,
    "assign_strategy": ASSIGN_STRATEGY,
    "profit_factor": PROFIT_FACTOR,
    "cleaning_rejects": CLEANING_REJECTS,
    "timed_trades": TIMED_TRADES,
    "kpi_summary": KPI_SUMMARY,
    "win_loss_split": WIN_LOSS_SPLIT,
    "filter_outcome": FILTER_OUTCOME,
    "filter_symbols": FILTER_SYMBOLS,
    "filter_strategies": FILTER_STRATEGIES,
    "filtered_kpis": FILTERED_KPIS,
    "kpis_by_symbol": KPIS_BY_SYMBOL,
    "kpis_by_strategy": KPIS_BY_STRATEGY,
    "symbol_options": SYMBOL_OPTIONS,
    "strategy_options": STRATEGY_OPTIONS,
    "strategy_catalog": STRATEGY_CATALOG,
    "period_calendar": PERIOD_CALENDAR,
    "pnl_daily": PNL_DAILY,
    "pnl_weekly": PNL_WEEKLY,
    "pnl_monthly": PNL_MONTHLY,
    "profit_evolution_daily": PROFIT_EVOLUTION_DAILY,
    "profit_evolution_weekly": PROFIT_EVOLUTION_WEEKLY,
    "profit_evolution_monthly": PROFIT_EVOLUTION_MONTHLY,
    "profit_evolution_unclipped": PROFIT_EVOLUTION_UNCLIPPED,
    "symbol_ranking": SYMBOL_RANKING,
    "holding_time_distribution": HOLDING_TIME_DISTRIBUTION,
    "journal_drawdown": JOURNAL_DRAWDOWN,
    "trader_leaderboard": TRADER_LEADERBOARD,
    "strategy_daily_pnl": STRATEGY_DAILY_PNL,
    "strategy_cumulative_pnl": STRATEGY_CUMULATIVE_PNL,
    "strategy_equity_curves": STRATEGY_EQUITY_CURVES,
    "equity_entry_slice": EQUITY_ENTRY_SLICE,
    "total_equity_curve": TOTAL_EQUITY_CURVE,
    "strategy_ranking": STRATEGY_RANKING,
    "profit_distribution": PROFIT_DISTRIBUTION,
    "profit_outliers": PROFIT_OUTLIERS,
    "trade_table": TRADE_TABLE,
    "trade_statement": TRADE_STATEMENT,
    "trade_page": TRADE_PAGE,
    "account_trade_history": ACCOUNT_TRADE_HISTORY,
    "journal_versions": JOURNAL_VERSIONS,
    "current_journals": CURRENT_JOURNALS,
    "account_kpis": ACCOUNT_KPIS,
    "account_monthly_pnl": ACCOUNT_MONTHLY_PNL,
    "peak_exposure": PEAK_EXPOSURE,
    "restore_profit": RESTORE_PROFIT,
    "detect_export_layout": DETECT_EXPORT_LAYOUT,
    "validate_export_columns": VALIDATE_EXPORT_COLUMNS,
    "skip_bad_lines": SKIP_BAD_LINES,
    "parse_export_lines": PARSE_EXPORT_LINES,
    "upload_outcomes": UPLOAD_OUTCOMES,
    "conform_export_rows": CONFORM_EXPORT_ROWS,
    "ingest_export_files": INGEST_EXPORT_FILES,
}


def all_reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
