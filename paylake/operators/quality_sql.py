"""Reference SQL (DuckDB dialect) for the quality gate, freshness and the
post-build table tests."""

from paylake.operators.marts_sql import (
    BANK_DIMENSION_SQL, BANK_DAILY_VOLUME_SQL, BANK_FLOW_SQL, CURRENCY_DIMENSION_SQL,
    DAILY_HEALTH_SQL, DAILY_TOTALS_SQL, STAGED_PAYMENTS_SQL,
)


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN floor(({part} * 20000 + {whole}) / (2 * {whole})) / 100.0 ELSE 0.0 END"


def _not_null(col: str) -> str:
    return f"""SELECT 'expect_column_values_to_not_be_null' AS expectation, '{col}' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE "{col}" IS NULL) AS unexpected_count,
       {_pct(f'count(*) FILTER (WHERE "{col}" IS NULL)', 'count(*)')} AS unexpected_percent,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value,
       count(*) FILTER (WHERE "{col}" IS NULL) = 0 AS success
FROM payment_records"""


def _non_negative(col: str) -> str:
    finite = f"CASE WHEN NOT isnan({col}) THEN {col} END"
    bad = f"count(*) FILTER (WHERE {col} < 0 AND NOT isnan({col}))"
    return f"""SELECT 'expect_column_values_to_be_positive', '{col}', count(*), {bad},
       {_pct(bad, 'count(*)')}, min({finite}), max({finite}), {bad} = 0
FROM payment_records"""


QUALITY_GATE_SQL = "\nUNION ALL\n".join([
    _not_null("timestamp"), _not_null("from_bank"), _not_null("amount_paid"),
    _non_negative("amount_paid"), _non_negative("amount_received"),
    f"""SELECT 'expect_column_values_to_be_in_set', 'is_laundering', count(is_laundering),
       count(*) FILTER (WHERE is_laundering NOT IN (0, 1)),
       {_pct('count(*) FILTER (WHERE is_laundering NOT IN (0, 1))', 'count(is_laundering)')},
       NULL, NULL, count(*) FILTER (WHERE is_laundering NOT IN (0, 1)) = 0
FROM payment_records""",
    """SELECT 'expect_table_row_count_to_be_between', NULL, count(*), NULL, NULL, NULL, NULL,
       count(*) >= 1
FROM payment_records""",
])

FRESHNESS_SQL = """
WITH m AS (SELECT max(timezone('UTC', "timestamp")) AS max_loaded_at FROM payment_records)
SELECT TIMESTAMP '2026-03-27 00:00:00' AS as_of, max_loaded_at,
       CAST(floor(epoch(TIMESTAMP '2026-03-27 00:00:00' - max_loaded_at)) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch(TIMESTAMP '2026-03-27 00:00:00' - max_loaded_at) > 172800 THEN 'error'
            WHEN epoch(TIMESTAMP '2026-03-27 00:00:00' - max_loaded_at) > 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
"""

NULL_KEY_ROWS_SQL = f"""
WITH stg AS ({STAGED_PAYMENTS_SQL})
SELECT 'transaction_ts' AS failed_column, * FROM stg WHERE transaction_ts IS NULL
UNION ALL SELECT 'from_bank', * FROM stg WHERE from_bank IS NULL
UNION ALL SELECT 'from_account', * FROM stg WHERE from_account IS NULL
UNION ALL SELECT 'amount_paid', * FROM stg WHERE amount_paid IS NULL
"""

REPEATED_HEALTH_DATES_SQL = f"""
WITH h AS ({DAILY_HEALTH_SQL})
SELECT transaction_date, count(*) AS n FROM h WHERE transaction_date IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

REPEATED_DAILY_KEYS_SQL = f"""
WITH d AS ({DAILY_TOTALS_SQL})
SELECT transaction_date, bank_code, currency_code, count(*) AS n FROM d
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def _orphans(name: str, child: str, column: str, parent: str, field: str) -> str:
    return f"""SELECT '{name}' AS relation, c.{column} AS child_value, count(*) AS orphan_rows
FROM ({child}) c
WHERE c.{column} IS NOT NULL
  AND c.{column} NOT IN (SELECT {field} FROM ({parent}) p WHERE {field} IS NOT NULL)
GROUP BY 1, 2"""


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join([
    _orphans("daily_bank", DAILY_TOTALS_SQL, "bank_code", BANK_DIMENSION_SQL, "bank_code"),
    _orphans("daily_currency", DAILY_TOTALS_SQL, "currency_code", CURRENCY_DIMENSION_SQL,
             "currency_code"),
    _orphans("volume_bank", BANK_DAILY_VOLUME_SQL, "bank_code", BANK_DIMENSION_SQL, "bank_code"),
    _orphans("flow_to_bank", BANK_FLOW_SQL, "to_bank", BANK_DIMENSION_SQL, "bank_code"),
])

NEGATIVE_DAILY_TOTALS_SQL = f"""
WITH d AS ({DAILY_TOTALS_SQL})
SELECT * FROM d WHERE total_amount_paid < 0 OR isnan(total_amount_paid)
"""
