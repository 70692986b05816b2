"""DuckDB SQL stating what the rate queries return, used to test them.

DuckDB turns decimal division into doubles, so these statements work on exact
integers in units of 1e-8 and round half away from zero by hand, step by step
as the Spark plans do: quotient to 15 places, real rate to 10, factor to 9.
Views carry the input table names.
"""


def _round_div(a: str, b: str) -> str:
    """Integer ``a / b`` rounded half away from zero (HUGEINT)."""
    return (
        f"(sign({a}) * sign({b}) * ((abs(({a})::HUGEINT) * 2 + abs(({b})::HUGEINT))"
        f" // (2 * abs(({b})::HUGEINT))))"
    )


def _units_to_pct(units: str) -> str:
    return f"(({units})::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8)"


_MONTH_JOIN_CTES = f"""
pairs AS (
  SELECT r.series_name, d.series_name AS deflator_name
  FROM series_catalog r JOIN series_catalog d ON r.deflator_id = d.series_id
  WHERE r.kind = 'rate'
), nominal_sums AS (
  SELECT series_name, date_trunc('month', reference_date)::DATE AS reference_month,
         sum((value_pct * 100000000)::HUGEINT) AS s, count(*)::HUGEINT AS n
  FROM typed_observations
  WHERE series_name IN (SELECT series_name FROM pairs)
  GROUP BY 1, 2
), nominal AS (
  SELECT series_name, reference_month,
         {_round_div(_round_div('s * 10000', 'n'), '10000')} AS n_u
  FROM nominal_sums
), joined AS (
  SELECT p.series_name, m.reference_month, m.n_u,
         (d.value_pct * 100000000)::HUGEINT AS i_u
  FROM nominal m
  JOIN pairs p USING (series_name)
  JOIN typed_observations d
    ON d.series_name = p.deflator_name
   AND date_trunc('month', d.reference_date)::DATE = m.reference_month
), rated AS (
  SELECT *, {_round_div('(q15 - 1000000000000000) * 100', '100000')} AS r10
  FROM (
    SELECT *, CASE WHEN i_u = -10000000000 THEN NULL
                   ELSE {_round_div('(10000000000 + n_u) * 1000000000000000', '10000000000 + i_u')}
              END AS q15
    FROM joined
  )
), factored AS (
  SELECT *, {_round_div('1000000000000 + r10', '1000')} AS g9 FROM rated
)"""

MONTH_JOIN_SQL = f"""
WITH {_MONTH_JOIN_CTES}
SELECT series_name, reference_month, {_units_to_pct('n_u')} AS nominal_pct,
       {_units_to_pct('i_u')} AS inflation_pct
FROM joined
"""

FISHER_RATE_SQL = f"""
WITH {_MONTH_JOIN_CTES}
SELECT series_name, reference_month, {_units_to_pct(_round_div('r10', '100'))} AS real_pct
FROM rated
"""

REAL_RATE_BY_SERIES_SQL = f"""
WITH {_MONTH_JOIN_CTES}
SELECT series_name, reference_month,
       {_units_to_pct('n_u')} AS nominal_pct,
       {_units_to_pct('i_u')} AS inflation_pct,
       {_units_to_pct(_round_div('r10', '100'))} AS real_pct,
       ((exp(sum(CASE WHEN g9 > 0 THEN ln(g9::DOUBLE / 1e9) END) OVER w) - 1) * 100)::DECIMAL(18,8)
         AS real_12m_pct
FROM factored
WINDOW w AS (PARTITION BY series_name ORDER BY reference_month, i_u
             ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

REAL_RATE_CALENDAR_WINDOW_SQL = f"""
WITH {_MONTH_JOIN_CTES}
SELECT series_name, reference_month,
       {_units_to_pct(_round_div('r10', '100'))} AS real_pct,
       ((exp(sum(CASE WHEN g9 > 0 THEN ln(g9::DOUBLE / 1e9) END) OVER w) - 1) * 100)::DECIMAL(18,8)
         AS real_12m_calendar_pct,
       count(*) OVER w AS months_in_window
FROM (SELECT *, year(reference_month) * 12 + month(reference_month) AS month_no FROM factored)
WINDOW w AS (PARTITION BY series_name ORDER BY month_no RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

MONTHLY_MEAN_SQL = f"""
SELECT series_name, reference_month,
       {_units_to_pct(_round_div(_round_div('s * 10000', 'n'), '10000'))} AS mean_pct
FROM (
  SELECT series_name, date_trunc('month', reference_date)::DATE AS reference_month,
         sum((value_pct * 100000000)::HUGEINT) AS s, count(*)::HUGEINT AS n
  FROM typed_observations GROUP BY 1, 2
)
"""

MONTH_ALIGN_SQL = """
SELECT t.series_name, date_trunc('month', t.reference_date)::DATE AS reference_month, t.value_pct
FROM typed_observations t
WHERE t.series_name IN (SELECT series_name FROM series_catalog WHERE frequency = 'monthly')
"""
