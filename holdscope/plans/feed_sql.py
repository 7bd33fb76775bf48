"""Reference SQL (DuckDB dialect) for the feed and name-list jobs.

Each constant states, as one plain SQL query over the raw tables registered
as views (``feed_rows``, ``security_list``), what the job of the same name
returns.  The test suite runs both and compares them; the SQL is written
independently of the DataFrame code, with windows and sorts a single
machine handles at test scale.
"""

from __future__ import annotations

# Unicode white space as Java's (?U)\s sees it, in RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _dec(x: str) -> str:
    return f"try_cast({_trim(x)} AS DECIMAL(38,10))"


def _whole(x: str) -> str:
    d = _dec(x)
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)"


def _pct(x: str) -> str:
    d = _dec(x)
    return f"(CASE WHEN {d} = round({d}, 2) THEN try_cast({d} AS DECIMAL(9,2)) END)"


def _level(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]{{1,9}}') THEN try_cast({t} AS INTEGER) END)"


def _ymd(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)"


_KEPT = f"NOT coalesce(starts_with({_trim('code')}, 'Y'), false) AND {_level('level')} IS DISTINCT FROM 16"

# Per-file catalog, latest file per date, typed snapshot and snapshot dates.
SNAPSHOT_CTES = f"""
files AS (
  SELECT file_name,
         {_ymd('arg_min_null(data_date, line_no)')} AS date,
         max(landed_at) AS landed_at,
         count(*) AS n_lines,
         count(*) FILTER (WHERE {_KEPT}) AS n_kept
  FROM feed_rows
  WHERE regexp_matches(file_name, '(^|/)stock_dist_[0-9]{{8}}\\.csv$')
  GROUP BY file_name
),
winners AS (
  SELECT * FROM files WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY landed_at DESC, file_name DESC) = 1
),
snap_dates AS (SELECT date FROM winners WHERE n_kept > 0),
typed AS (
  SELECT f.line_no, w.date, {_trim('f.code')} AS stock_id, {_level('f.level')} AS level,
         {_whole('f.holders')} AS holders, {_whole('f.shares')} AS shares, {_pct('f.pct')} AS pct
  FROM feed_rows f JOIN winners w USING (file_name)
),
snapshot AS (
  SELECT stock_id, date, level, holders, shares, pct FROM typed
  WHERE NOT coalesce(starts_with(stock_id, 'Y'), false) AND level IS DISTINCT FROM 16
  QUALIFY row_number() OVER (PARTITION BY stock_id, date, level ORDER BY line_no DESC) = 1
)"""

NAMES_CTES = f"""
names AS (
  SELECT {_trim('stock_id')} AS stock_id, arg_max_null(stock_name, line_no) AS stock_name,
         max(line_no) AS line_no
  FROM security_list
  WHERE {_trim('stock_id')} <> ''
  GROUP BY 1
)"""


def _tier_sums(min_level: int = 10) -> str:
    return f"""
sums AS (
  SELECT stock_id, date,
         CAST(coalesce(sum(shares) FILTER (WHERE level BETWEEN 10 AND 15), 0) AS BIGINT) AS shares_100,
         CAST(coalesce(sum(shares) FILTER (WHERE level BETWEEN 12 AND 15), 0) AS BIGINT) AS shares_400,
         CAST(coalesce(sum(shares) FILTER (WHERE level = 15), 0) AS BIGINT) AS shares_1000,
         CAST(coalesce(sum(shares) FILTER (WHERE level BETWEEN {min_level} AND 15), 0) AS BIGINT) AS shares_x,
         coalesce(bool_or(level BETWEEN 10 AND 15 OR level = 17), false) AS present_100,
         coalesce(bool_or(level BETWEEN {min_level} AND 15 OR level = 17), false) AS present_x,
         coalesce(bool_or(level = 17), false) AS has_total,
         max(shares) FILTER (WHERE level = 17) AS total_reported,
         CAST(coalesce(sum(shares) FILTER (WHERE level BETWEEN 1 AND 15), 0) AS BIGINT) AS band_sum
  FROM snapshot GROUP BY stock_id, date
)"""


def _floordiv(a: str, b: str) -> str:
    """Exact floor division of integers: remove the non-negative remainder, then divide."""
    x = f"(CASE WHEN {b} < 0 THEN -({a}) ELSE ({a}) END)"
    y = f"abs({b})"
    return f"(CASE WHEN {b} <> 0 THEN ({x} - ((({x}) % {y}) + {y}) % {y}) // {y} END)"


def _ratio(part: str, whole: str) -> str:
    return f"(CAST({part} AS DOUBLE) / nullif(CAST({whole} AS DOUBLE), 0) * 100.0)"


PANEL_CTE = f"""
panel AS (
  SELECT stock_id, date,
         coalesce({_ratio('shares_100', 'total_reported')}, 0.0) AS pct_100,
         coalesce({_ratio('shares_400', 'total_reported')}, 0.0) AS pct_400,
         coalesce({_ratio('shares_1000', 'total_reported')}, 0.0) AS pct_1000
  FROM sums WHERE present_100
)"""

TREND_CTE = f"""
trend AS (
  SELECT stock_id, date,
         {_ratio('shares_100', 'tot')} AS pct_100,
         {_ratio('shares_400', 'tot')} AS pct_400,
         {_ratio('shares_1000', 'tot')} AS pct_1000
  FROM (SELECT *, CASE WHEN has_total THEN total_reported ELSE band_sum END AS tot FROM sums)
  WHERE tot IS DISTINCT FROM 0
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


SECURITY_NAMES_SQL = _with(NAMES_CTES) + "SELECT stock_id, stock_name, line_no FROM names"

NAME_LIST_DUPLICATES_SQL = f"""
SELECT {_trim('stock_id')} AS stock_id, count(*) AS n_lines, count(DISTINCT stock_name) AS n_names,
       arg_max_null(stock_name, line_no) AS current_name
FROM security_list WHERE {_trim('stock_id')} <> ''
GROUP BY 1 HAVING count(*) > 1"""

FEED_FILE_DISCOVERY_SQL = f"""
SELECT file_name,
       CAST(try_strptime(regexp_extract(file_name, '(^|/)stock_dist_([0-9]{{8}})\\.csv$', 2), '%Y%m%d') AS DATE)
         AS file_date,
       max(landed_at) AS landed_at, count(*) AS n_lines
FROM feed_rows
WHERE regexp_matches(file_name, '(^|/)stock_dist_[0-9]{{8}}\\.csv$')
GROUP BY file_name
HAVING file_date IS NOT NULL"""

_BLANK_H = f"(holders IS NULL OR {_trim('holders')} = '')"
_BLANK_S = f"(shares IS NULL OR {_trim('shares')} = '')"
FEED_VALUE_AUDIT_SQL = f"""
WITH counted AS (
  SELECT file_name, line_no, data_date, code, level, holders, shares, pct, pct_header, landed_at,
         count(*) AS copies
  FROM feed_rows GROUP BY ALL
)
SELECT file_name,
       CAST(sum(copies) AS BIGINT) AS n_lines,
       CAST(sum(CASE WHEN {_BLANK_H} THEN copies ELSE 0 END) AS BIGINT) AS blank_holders,
       CAST(sum(CASE WHEN {_BLANK_S} THEN copies ELSE 0 END) AS BIGINT) AS blank_shares,
       CAST(sum(CASE WHEN NOT {_BLANK_S} AND {_whole('shares')} IS NULL THEN copies ELSE 0 END) AS BIGINT)
         AS bad_shares,
       CAST(sum(CASE WHEN NOT {_BLANK_S} AND regexp_matches(shares, '[Ee]') THEN copies ELSE 0 END) AS BIGINT)
         AS sci_shares,
       CAST(sum(copies - 1) AS BIGINT) AS dup_lines
FROM counted GROUP BY file_name"""

FEED_CONFLICTS_SQL = f"""
WITH {SNAPSHOT_CTES.split('winners AS')[0].strip().rstrip(',')},
allrows AS (
  SELECT f.file_name, w.date, {_trim('f.code')} AS stock_id, {_level('f.level')} AS level,
         {_whole('f.holders')} AS holders, {_whole('f.shares')} AS shares, {_pct('f.pct')} AS pct
  FROM feed_rows f JOIN files w USING (file_name)
  WHERE w.date IS NOT NULL
)
SELECT stock_id, date, level, count(DISTINCT file_name) AS n_files,
       count(DISTINCT {{'h': holders, 's': shares, 'p': pct}}) AS n_versions
FROM allrows
WHERE NOT coalesce(starts_with(stock_id, 'Y'), false) AND level IS DISTINCT FROM 16
GROUP BY stock_id, date, level
HAVING count(DISTINCT {{'h': holders, 's': shares, 'p': pct}}) > 1"""

FEED_TO_SNAPSHOT_SQL = _with(SNAPSHOT_CTES) + "SELECT * FROM snapshot"
SNAPSHOT_EXPORT_ROUNDTRIP_SQL = FEED_TO_SNAPSHOT_SQL

REPORT_DATES_SQL = _with(SNAPSHOT_CTES) + """
SELECT CASE WHEN rn = 1 THEN 'current' ELSE 'previous' END AS role, date
FROM (SELECT date, row_number() OVER (ORDER BY date DESC) AS rn FROM snap_dates) WHERE rn <= 2"""

CONCENTRATION_PANEL_SQL = _with(SNAPSHOT_CTES, _tier_sums(), PANEL_CTE) + "SELECT * FROM panel"
CONCENTRATION_TREND_SQL = _with(SNAPSHOT_CTES, _tier_sums(), TREND_CTE) + "SELECT * FROM trend"
CONCENTRATION_TREND_FOR_IDS_SQL = CONCENTRATION_TREND_SQL + " WHERE stock_id IN ('000001')"
LATEST_TIER_VALUES_SQL = _with(SNAPSHOT_CTES, _tier_sums(), TREND_CTE) + """
SELECT stock_id, date, pct_100, pct_400, pct_1000 FROM trend
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY date DESC) = 1"""
TREND_CHART_SERIES_SQL = _with(SNAPSHOT_CTES, _tier_sums(), TREND_CTE) + """
SELECT stock_id, date, 'pct_100' AS series, pct_100 AS value FROM trend
UNION ALL SELECT stock_id, date, 'pct_400', pct_400 FROM trend
UNION ALL SELECT stock_id, date, 'pct_1000', pct_1000 FROM trend"""

TIER_AND_TOTAL_SHARES_SQL = _with(SNAPSHOT_CTES, _tier_sums()) + """
SELECT stock_id, date, shares_100, shares_400, shares_1000, CAST(total_reported AS BIGINT) AS total_reported,
       CAST(CASE WHEN has_total THEN total_reported ELSE band_sum END AS BIGINT) AS total_fallback
FROM sums"""

SNAPSHOT_CONSISTENCY_AUDIT_SQL = _with(SNAPSHOT_CTES) + f""",
w AS (
  SELECT *, max(coalesce(holders, 0)) FILTER (WHERE level = 17) OVER (PARTITION BY stock_id, date) AS th,
         max(shares) FILTER (WHERE level = 17) OVER (PARTITION BY stock_id, date) AS ts
  FROM snapshot
),
b AS (
  SELECT stock_id, date, any_value(th) AS th, any_value(ts) AS ts,
         count(*) FILTER (WHERE level BETWEEN 1 AND 15) AS n_levels,
         CAST(coalesce(sum(coalesce(holders, 0)) FILTER (WHERE level BETWEEN 1 AND 15), 0) AS BIGINT) AS bh,
         CAST(coalesce(sum(coalesce(shares, 0)) FILTER (WHERE level BETWEEN 1 AND 15), 0) AS BIGINT) AS bs,
         count(*) FILTER (WHERE level BETWEEN 1 AND 15 AND ts IS NOT NULL AND ts <> 0 AND (pct IS NULL OR
             CAST(pct * 100 AS BIGINT) <> {_floordiv('CAST(coalesce(shares, 0) AS HUGEINT) * 10000', 'ts')})) AS bad
  FROM w GROUP BY stock_id, date
)
SELECT stock_id, date, n_levels,
       CASE WHEN ts IS NOT NULL AND ts <> 0 THEN coalesce(th, 0) - bh END AS holders_gap,
       CASE WHEN ts IS NOT NULL AND ts <> 0 THEN ts - bs END AS shares_gap,
       CASE WHEN ts IS NOT NULL AND ts <> 0 THEN bad END AS pct_bad
FROM b"""


def _compare(pairs_cte: str, tier: str = "100", extra_tiers: bool = True, listed: bool = True) -> str:
    """SQL rows comparing panel values on ``date`` against ``prev_date`` for each pair."""
    cols_c = ", ".join(f"c.pct_{t} AS curr_{t}" for t in (["100", "400", "1000"] if extra_tiers else [tier]))
    cols_p = ", ".join(f"v.pct_{t} AS prev_{t}" for t in (["100", "400", "1000"] if extra_tiers else [tier]))
    cols_d = ", ".join(f"c.pct_{t} - v.pct_{t} AS diff_{t}" for t in (["100", "400", "1000"] if extra_tiers else [tier]))
    return f"""
cmp AS (
  SELECT p.date, p.prev_date, c.stock_id, n.stock_name, {cols_c}, {cols_p}, {cols_d}
  FROM {pairs_cte} p
  JOIN panel c ON c.date = p.date
  JOIN names n ON n.stock_id = c.stock_id
  LEFT JOIN panel v ON v.stock_id = c.stock_id AND v.date = p.prev_date
)"""


_NEWEST_PAIR = """
pair AS (
  SELECT max(date) AS date, min(date) AS prev_date
  FROM (SELECT date FROM snap_dates ORDER BY date DESC LIMIT 2) HAVING count(*) = 2
)"""

_ALL_PAIRS = """
pairs AS (
  SELECT date, prev_date FROM (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM snap_dates)
  WHERE prev_date IS NOT NULL
)"""

_REPORT_BASE = _with(SNAPSHOT_CTES, NAMES_CTES, _tier_sums(), PANEL_CTE, _NEWEST_PAIR, _compare("pair"))
CHANGE_REPORT_SQL = _REPORT_BASE + """
SELECT stock_id, stock_name, curr_100, curr_400, curr_1000, prev_100, prev_400, prev_1000,
       diff_100, diff_400, diff_1000,
       CAST(row_number() OVER (ORDER BY diff_100 DESC NULLS LAST, stock_id) AS INTEGER) AS rank
FROM cmp"""
REPORT_EXPORT_ROUNDTRIP_SQL = CHANGE_REPORT_SQL

TOP_GAINERS_SQL = f"""
SELECT rank, stock_id, stock_name,
       CASE WHEN prev_100 IS NOT NULL THEN printf('%.2f%%', round(prev_100, 2)) END AS prev_100,
       CASE WHEN curr_100 IS NOT NULL THEN printf('%.2f%%', round(curr_100, 2)) END AS curr_100,
       CASE WHEN diff_100 IS NOT NULL THEN printf('%.2f%%', round(diff_100, 2)) END AS diff_100
FROM ({CHANGE_REPORT_SQL}) WHERE rank <= 20"""

WATCHLIST_CODES_SQL = f"SELECT rank, stock_id FROM ({CHANGE_REPORT_SQL}) WHERE rank <= 10"

WATCHLIST_TREND_SQL = (_with(SNAPSHOT_CTES, NAMES_CTES, _tier_sums(), PANEL_CTE, TREND_CTE, _NEWEST_PAIR,
                             _compare("pair")) + """,
ranked AS (SELECT stock_id, row_number() OVER (ORDER BY diff_100 DESC NULLS LAST, stock_id) AS rank FROM cmp)
SELECT t.* FROM trend t WHERE t.stock_id IN (SELECT stock_id FROM ranked WHERE rank <= 10)""")

CHANGE_REPORT_ALL_WEEKS_SQL = _with(SNAPSHOT_CTES, NAMES_CTES, _tier_sums(), PANEL_CTE, _ALL_PAIRS,
                                    _compare("pairs")) + """
SELECT date, prev_date, stock_id, stock_name, curr_100, curr_400, curr_1000, prev_100, prev_400, prev_1000,
       diff_100, diff_400, diff_1000,
       CAST(row_number() OVER (PARTITION BY date ORDER BY diff_100 DESC NULLS LAST, stock_id) AS INTEGER) AS rank
FROM cmp"""

WEEKLY_TOP_GAINERS_SQL = f"""
SELECT date, rank, prev_date, stock_id, stock_name, prev_100, curr_100, diff_100
FROM ({CHANGE_REPORT_ALL_WEEKS_SQL}) WHERE rank <= 20"""


def _movers_sql(min_level: int = 12, n: int = 10, absolute: bool = False, span: bool = False) -> str:
    panel_x = f"""
panel AS (
  SELECT stock_id, date, coalesce({_ratio('shares_x', 'total_reported')}, 0.0) AS pct_x
  FROM sums WHERE present_x
)"""
    pair = ("""
pair AS (SELECT max(date) AS date, min(date) AS prev_date FROM snap_dates HAVING max(date) > min(date))"""
            if span else _NEWEST_PAIR)
    key = "abs(diff_x)" if absolute else "diff_x"
    return _with(SNAPSHOT_CTES, NAMES_CTES, _tier_sums(min_level), panel_x, pair,
                 _compare("pair", "x", extra_tiers=False)) + f"""
SELECT CAST(row_number() OVER (ORDER BY {key} DESC NULLS LAST, stock_id) AS INTEGER) AS rank,
       stock_id, stock_name, prev_x AS prev_pct, curr_x AS curr_pct, diff_x AS diff
FROM cmp
QUALIFY rank <= {n}"""


TOP_MOVERS_SQL = _movers_sql()
TOP_MOVERS_ABSOLUTE_SQL = _movers_sql(absolute=True)
TOP_MOVERS_ALL_SPAN_SQL = _movers_sql(span=True)

LISTING_CHANGES_SQL = _with(SNAPSHOT_CTES, NAMES_CTES, _NEWEST_PAIR) + """,
c AS (SELECT DISTINCT s.stock_id FROM snapshot s JOIN pair p ON s.date = p.date WHERE s.stock_id IS NOT NULL),
v AS (SELECT DISTINCT s.stock_id FROM snapshot s JOIN pair p ON s.date = p.prev_date WHERE s.stock_id IS NOT NULL)
SELECT coalesce(c.stock_id, v.stock_id) AS stock_id,
       CASE WHEN c.stock_id IS NOT NULL THEN 'new' ELSE 'gone' END AS change,
       coalesce(c.stock_id, v.stock_id) IN (SELECT stock_id FROM names) AS listed
FROM c FULL JOIN v ON c.stock_id = v.stock_id
WHERE c.stock_id IS NULL OR v.stock_id IS NULL"""

LISTING_COVERAGE_SQL = _with(SNAPSHOT_CTES, NAMES_CTES) + """,
cur AS (SELECT DISTINCT stock_id FROM snapshot
        WHERE date = (SELECT max(date) FROM snap_dates) AND stock_id IS NOT NULL)
SELECT stock_id, 'unlisted' AS status FROM cur WHERE stock_id NOT IN (SELECT stock_id FROM names)
UNION ALL
SELECT stock_id, 'absent' FROM names WHERE stock_id NOT IN (SELECT stock_id FROM cur)"""

HOLDER_COUNT_TREND_SQL = _with(SNAPSHOT_CTES) + f"""
, h AS (
  SELECT stock_id, date,
         CAST(coalesce(sum(holders) FILTER (WHERE level BETWEEN 10 AND 15), 0) AS BIGINT) AS holders_100,
         CAST(coalesce(sum(holders) FILTER (WHERE level BETWEEN 12 AND 15), 0) AS BIGINT) AS holders_400,
         CAST(coalesce(sum(holders) FILTER (WHERE level = 15), 0) AS BIGINT) AS holders_1000,
         coalesce(bool_or(level = 17), false) AS has_total,
         max(holders) FILTER (WHERE level = 17) AS total_row,
         CAST(coalesce(sum(holders) FILTER (WHERE level BETWEEN 1 AND 15), 0) AS BIGINT) AS band_holders
  FROM snapshot GROUP BY stock_id, date
), t AS (SELECT *, CAST(CASE WHEN has_total THEN total_row ELSE band_holders END AS BIGINT) AS total_holders FROM h)
SELECT stock_id, date, total_holders, holders_100, holders_400, holders_1000,
       {_ratio('holders_100', 'total_holders')} AS holder_pct_100,
       {_ratio('holders_400', 'total_holders')} AS holder_pct_400,
       {_ratio('holders_1000', 'total_holders')} AS holder_pct_1000
FROM t"""

_HOLDER_MEASURES = ("total_holders", "holders_100", "holders_400", "holders_1000")

HOLDER_COUNT_CHANGES_SQL = (
    "WITH " + NAMES_CTES + ", hct AS (" + HOLDER_COUNT_TREND_SQL + ")" +
    ", snap_dates AS (" + _with(SNAPSHOT_CTES) + " SELECT date FROM snap_dates)" + "," + _NEWEST_PAIR + """,
cmp AS (
  SELECT c.stock_id, n.stock_name, """ + ", ".join(
        f"c.{m} AS curr_{m}, v.{m} AS prev_{m}, c.{m} - v.{m} AS diff_{m}" for m in _HOLDER_MEASURES) + """
  FROM pair p
  JOIN hct c ON c.date = p.date
  JOIN names n ON n.stock_id = c.stock_id
  LEFT JOIN hct v ON v.stock_id = c.stock_id AND v.date = p.prev_date
)
SELECT *, CAST(row_number() OVER (ORDER BY diff_total_holders ASC NULLS LAST, stock_id) AS INTEGER) AS rank
FROM cmp""")
