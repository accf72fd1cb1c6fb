"""The master table stated in plain SQL (DuckDB dialect), as an independent check.

The SQL computes every master column except ``office_location``, which is a seeded random
draw and therefore left null here. Other checks build on ``MASTER_SQL`` as a common
table expression named ``master``.
"""

# Leading and trailing Unicode white space, as an RE2 pattern.
_WS = r"[\x{0009}-\x{000d}\x{0020}\x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_OUTER_WS = f"^{_WS}+|{_WS}+$"


def strip_sql(expr: str) -> str:
    """SQL for ``expr`` with outer Unicode white space removed."""
    return f"regexp_replace({expr}, '{_OUTER_WS}', '', 'g')"


def key_sql(expr: str) -> str:
    """SQL for the normalised product key of ``expr``."""
    return f"replace(lower({strip_sql(expr)}), ' ', '')"


def date_sql(expr: str) -> str:
    """SQL parsing a day-first date and moving it 2922 days later."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) + INTERVAL 2922 DAY END)::DATE"
    )


def nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


LOOKUPS_SQL = """
agent_map AS (SELECT source_name, min(target_name) AS target_name FROM name_map
              WHERE kind = 'agent' GROUP BY source_name),
manager_map AS (SELECT source_name, min(target_name) AS target_name FROM name_map
                WHERE kind = 'manager' GROUP BY source_name),
product_map AS (SELECT source_name, min(target_name) AS target_name FROM name_map
                WHERE kind = 'product' GROUP BY source_name)
"""

DEAL_LINES_SQL = f"""
deal_lines AS (
  SELECT sp.opportunity_id,
         coalesce(am.target_name, sp.sales_agent) AS sales_agent,
         coalesce(pm.target_name, sp.pkey) AS product,
         sp.pkey AS product_key,
         sp.account, sp.deal_stage,
         {date_sql('sp.engage_date')} AS engage_date,
         {date_sql('sp.close_date')} AS close_date,
         sp.close_value,
         sp.engage_date AS engage_text, sp.close_date AS close_text,
         sp.sales_agent AS raw_agent, sp.product AS raw_product
  FROM (SELECT *, {key_sql('product')} AS pkey FROM sales_pipeline) sp
  LEFT JOIN agent_map am ON sp.sales_agent = am.source_name
  LEFT JOIN product_map pm ON sp.pkey = pm.source_name
)
"""

DIMENSIONS_SQL = f"""
teams AS (
  SELECT coalesce(am.target_name, t.sales_agent) AS sales_agent,
         coalesce(mm.target_name, t.manager) AS manager, t.regional_office
  FROM sales_teams t
  LEFT JOIN agent_map am ON t.sales_agent = am.source_name
  LEFT JOIN manager_map mm ON t.manager = mm.source_name
),
catalog AS (
  SELECT coalesce(pm.target_name, p.pkey) AS product, p.series,
         {nan_null('p.sales_price')} AS sales_price
  FROM (SELECT *, {key_sql('product')} AS pkey FROM products) p
  LEFT JOIN product_map pm ON p.pkey = pm.source_name
),
accts AS (
  SELECT account,
         replace(lower({strip_sql('sector')}), 'technolgy', 'technology') AS sector,
         year_established, {nan_null('revenue')} AS revenue, {nan_null('employees')} AS employees
  FROM accounts
)
"""

JOINED_SQL = """
closed AS (
  SELECT opportunity_id, sales_agent, product, coalesce(account, 'Unknown') AS account,
         deal_stage, engage_date, close_date, close_value
  FROM deal_lines
  WHERE deal_stage IN ('Won', 'Lost') AND close_value >= 0 AND NOT isnan(close_value)
),
joined AS (
  SELECT c.*, t.manager, t.regional_office, p.series, p.sales_price,
         a.sector, a.year_established, a.revenue, a.employees,
         CAST(CASE WHEN c.close_date - c.engage_date >= 0
                   THEN c.close_date - c.engage_date END AS DOUBLE) AS deal_duration_days,
         CAST(month(c.close_date) AS INTEGER) AS close_month,
         CAST(year(c.close_date) AS INTEGER) AS close_year,
         CAST(quarter(c.close_date) AS INTEGER) AS close_quarter,
         strftime(c.close_date, '%Y-%m') AS close_yearmonth,
         CASE WHEN p.sales_price > 0
              THEN greatest(0.0, least(1.0, (p.sales_price - c.close_value) / p.sales_price))
              ELSE 0.0 END AS discount_rate,
         CASE WHEN c.deal_stage = 'Won' THEN 1 ELSE 0 END AS is_won
  FROM closed c
  LEFT JOIN teams t ON c.sales_agent IS NOT DISTINCT FROM t.sales_agent
  LEFT JOIN catalog p ON c.product IS NOT DISTINCT FROM p.product
  LEFT JOIN accts a ON c.account = a.account
),
agent_rates AS (
  SELECT sales_agent,
         round_even(CAST(sum(is_won) AS DOUBLE) / count(*) * 100, 0) / 100 AS agent_win_rate
  FROM joined WHERE sales_agent IS NOT NULL GROUP BY sales_agent
),
medians AS (
  SELECT median(deal_duration_days) AS m_dur, median(revenue) AS m_rev,
         median(employees) AS m_emp, median(sales_price) AS m_price,
         median(discount_rate) AS m_disc
  FROM joined
)
"""

MASTER_SELECT_SQL = """
SELECT j.opportunity_id, j.sales_agent, j.product, j.account, j.deal_stage,
       j.engage_date, j.close_date,
       round_even(j.close_value * 83.0, 0) AS close_value,
       j.manager, j.regional_office, j.series,
       round_even(coalesce(j.sales_price, m.m_price) * 83.0, 0) AS sales_price,
       j.sector, j.year_established,
       round_even(coalesce(j.revenue, m.m_rev) * 83.0, 0) AS revenue,
       coalesce(j.employees, m.m_emp) AS employees,
       CAST(NULL AS VARCHAR) AS office_location,
       coalesce(j.deal_duration_days, m.m_dur) AS deal_duration_days,
       j.close_month, j.close_year, j.close_quarter, j.close_yearmonth,
       coalesce(j.discount_rate, m.m_disc) AS discount_rate,
       j.is_won, r.agent_win_rate
FROM joined j CROSS JOIN medians m
LEFT JOIN agent_rates r ON j.sales_agent = r.sales_agent
"""

# Common table expressions up to and including ``master``; append ``SELECT ... FROM master``.
MASTER_CTES = (
    "WITH "
    + ",\n".join([LOOKUPS_SQL, DEAL_LINES_SQL, DIMENSIONS_SQL, JOINED_SQL])
    + f",\nmaster AS ({MASTER_SELECT_SQL})\n"
)

MASTER_SQL = MASTER_CTES + "SELECT * FROM master"


def over_master(select_sql: str) -> str:
    """A query over the SQL master: ``select_sql`` may name ``master`` and ``joined``."""
    return MASTER_CTES + select_sql


def pct_ratio_sql(num: str, den: str) -> str:
    """``num / den * 100`` rounded half-even to 1 place, null for a zero denominator."""
    return (
        f"(round_even(CAST({num} AS DOUBLE) / CAST(NULLIF({den}, 0) AS DOUBLE) * 100 * 10, 0) / 10)"
    )


def pct_scaled_sql(num: str, den: str) -> str:
    """``100 * num / den`` rounded half-even to 1 place, null for a zero denominator."""
    return (
        f"(round_even(CAST(100 AS DOUBLE) * CAST({num} AS DOUBLE) "
        f"/ CAST(NULLIF({den}, 0) AS DOUBLE) * 10, 0) / 10)"
    )


def round_sql(expr: str, digits: int = 0) -> str:
    """Half-even rounding of a double to ``digits`` places, scaling first."""
    if digits == 0:
        return f"round_even(CAST({expr} AS DOUBLE), 0)"
    return f"(round_even(CAST({expr} AS DOUBLE) * {10 ** digits}, 0) / {10 ** digits})"


# Monthly won-revenue features over ``master``, optionally per series key.
def monthly_features_sql(keys: str = "") -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    key_cols = f"{keys}, " if keys else ""
    key_filter = "".join(f" AND {k.strip()} IS NOT NULL" for k in keys.split(",")) if keys else ""
    return f"""
monthly AS (
  SELECT {key_cols}close_yearmonth, sum(close_value) AS total_revenue,
         count(opportunity_id) AS num_deals, avg(close_value) AS avg_deal_value,
         avg(deal_duration_days) AS avg_duration
  FROM master WHERE is_won = 1 AND close_yearmonth IS NOT NULL{key_filter}
  GROUP BY {key_cols}close_yearmonth
),
lagged AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS time_index,
         lag(total_revenue, 1) OVER w AS lag_1, lag(total_revenue, 2) OVER w AS lag_2,
         lag(total_revenue, 3) OVER w AS lag_3,
         CASE WHEN count(total_revenue) OVER w3 = 3 THEN avg(total_revenue) OVER w3 END
           AS rolling_mean_3
  FROM monthly
  WINDOW w AS ({part} ORDER BY close_yearmonth),
         w3 AS ({part} ORDER BY close_yearmonth ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
features AS (
  SELECT {key_cols}close_yearmonth, total_revenue, num_deals, avg_deal_value, avg_duration,
         time_index, lag_1, lag_2, lag_3, rolling_mean_3
  FROM lagged
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
    AND rolling_mean_3 IS NOT NULL AND avg_duration IS NOT NULL AND avg_deal_value IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN row_number() OVER ({part} ORDER BY close_yearmonth)
                      <= floor(count(*) OVER ({part}) * 0.75)
                 THEN 'train' ELSE 'test' END AS split
  FROM features
)
"""
