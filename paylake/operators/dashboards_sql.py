"""Reference SQL (DuckDB dialect) for the dashboard queries."""

from paylake.operators.marts_sql import DAILY_HEALTH_SQL, DAILY_TOTALS_SQL, PAYMENT_FACT_SQL

_FACT = f"WITH fact AS ({PAYMENT_FACT_SQL})"
# Amount paid with NaN treated as missing.
_PAID = "CASE WHEN NOT isnan(amount_paid) THEN amount_paid END"


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN floor(({part} * 20000 + {whole}) / (2 * {whole})) / 100.0 END"


HEADLINE_FIGURES_SQL = f"""{_FACT}
SELECT count(*) AS total_transactions, coalesce(sum({_PAID}), 0.0) AS total_amount,
       sum({_PAID}) / nullif(count({_PAID}), 0) AS avg_transaction_amount,
       count(DISTINCT from_bank) AS active_banks
FROM fact
"""

DAILY_TREND_SQL = f"""{_FACT}
SELECT transaction_date, count(*) AS transaction_count, coalesce(sum({_PAID}), 0.0) AS total_amount
FROM fact GROUP BY 1 ORDER BY 1
"""

TOP_SENDING_BANKS_SQL = f"""{_FACT},
b AS (SELECT from_bank AS bank_code, coalesce(sum({_PAID}), 0.0) AS total_amount,
             count(*) AS transaction_count
      FROM fact WHERE from_bank IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, bank_code) AS BIGINT) AS rank,
       bank_code, total_amount, transaction_count
FROM b ORDER BY rank LIMIT 10
"""

CURRENCY_SHARE_SQL = f"""{_FACT},
c AS (SELECT payment_currency AS currency_code, count(*) AS transaction_count,
             coalesce(sum({_PAID}), 0.0) AS total_amount FROM fact GROUP BY 1),
t AS (SELECT count(*) AS n FROM fact)
SELECT currency_code, transaction_count, total_amount, {_pct('transaction_count', 'n')} AS count_share_pct
FROM c, t
"""

_CCY = ["USD", "EUR", "GBP", "JPY", "CNY", "INR", "CHF", "CAD", "AUD", "MXN", "BRL", "SAR",
        "ILS", "RUB", "XBT"]

CURRENCY_GRID_SQL = f"""{_FACT}
SELECT payment_currency AS source_currency,
       {', '.join(f"CAST(nullif(count(*) FILTER (WHERE receiving_currency = '{c}'), 0) AS BIGINT) AS {c}" for c in _CCY)}
FROM fact GROUP BY 1
"""

OPERATIONS_HEADLINE_SQL = f"""{_FACT},
h AS ({DAILY_HEALTH_SQL})
SELECT (SELECT max(report_generated_at) FROM h) AS last_refresh,
       (SELECT CAST(sum(record_count) AS BIGINT) FROM h) AS records_processed,
       count(DISTINCT from_bank) AS source_banks, count(DISTINCT to_bank) AS dest_banks
FROM fact
"""

WEEKDAY_HOUR_GRID_SQL = f"""{_FACT}
SELECT day_of_week,
       {', '.join(f"CAST(nullif(count(*) FILTER (WHERE transaction_hour = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24))}
FROM fact GROUP BY 1
"""

DAILY_RECORD_COUNT_SQL = f"""WITH h AS ({DAILY_HEALTH_SQL})
SELECT transaction_date, record_count FROM h ORDER BY 1
"""

HOURLY_DISTRIBUTION_SQL = f"""{_FACT}
SELECT transaction_hour, count(*) AS transaction_count, coalesce(sum({_PAID}), 0.0) AS total_amount
FROM fact GROUP BY 1
"""

WEEKLY_HEALTH_SQL = f"""WITH h AS ({DAILY_HEALTH_SQL})
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
       count(*) AS days_with_data, CAST(sum(record_count) AS BIGINT) AS record_count,
       min(earliest_hour) AS earliest_hour, max(latest_hour) AS latest_hour
FROM h GROUP BY 1
"""

RISK_HEADLINE_SQL = f"""{_FACT},
r AS (SELECT count(*) AS total_transactions,
             CAST(count(*) FILTER (WHERE is_laundering = 1) AS BIGINT) AS flagged_count,
             coalesce(sum({_PAID}) FILTER (WHERE is_laundering = 1), 0.0) AS amount_at_risk
      FROM fact)
SELECT total_transactions, flagged_count, {_pct('flagged_count', 'total_transactions')} AS flag_rate_pct,
       amount_at_risk FROM r
"""


def _flag_rate_sql(key: str) -> str:
    return f"""{_FACT},
g AS (SELECT {key}, count(*) AS transaction_count,
             CAST(count(*) FILTER (WHERE is_laundering = 1) AS BIGINT) AS flagged_count
      FROM fact GROUP BY 1)
SELECT *, {_pct('flagged_count', 'transaction_count')} AS flag_rate_pct FROM g
"""


FLAG_RATE_BY_FORMAT_SQL = _flag_rate_sql("payment_format")
FLAG_RATE_BY_TIER_SQL = _flag_rate_sql("value_tier")

BUSIEST_BANK_GRID_SQL = f"""{_FACT},
b AS (SELECT from_bank AS bank FROM fact WHERE from_bank IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, from_bank LIMIT 10),
c AS (SELECT from_bank, to_bank, count(*) AS n, coalesce(sum({_PAID}), 0.0) AS amt
      FROM fact GROUP BY 1, 2)
SELECT f.bank AS from_bank, t.bank AS to_bank, coalesce(c.n, 0) AS transaction_count,
       coalesce(c.amt, 0.0) AS total_amount
FROM b f CROSS JOIN b t LEFT JOIN c ON c.from_bank = f.bank AND c.to_bank = t.bank
"""

SUSPICIOUS_PAIRS_SQL = f"""{_FACT},
p AS (SELECT from_bank, to_bank,
             CAST(count(*) FILTER (WHERE is_laundering = 1) AS BIGINT) AS flagged_count,
             coalesce(sum({_PAID}) FILTER (WHERE is_laundering = 1), 0.0) AS flagged_amount,
             count(*) AS transaction_count
      FROM fact WHERE from_bank IS NOT NULL AND to_bank IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY flagged_count DESC, flagged_amount DESC, from_bank, to_bank)
            AS BIGINT) AS rank, *
FROM p WHERE flagged_count > 0 ORDER BY rank LIMIT 10
"""

MONTHLY_VOLUME_SQL = f"""{_FACT}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       count(*) AS transaction_count, coalesce(sum({_PAID}), 0.0) AS total_amount
FROM fact GROUP BY 1 ORDER BY 1
"""

SETTLEMENT_BREAKDOWN_SQL = f"""{_FACT}
SELECT from_bank, payment_currency, payment_format, count(*) AS transaction_count,
       coalesce(sum({_PAID}), 0.0) AS total_amount
FROM fact GROUP BY ALL
"""

DAILY_PREVIEW_SQL = f"""WITH d AS ({DAILY_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY transaction_date NULLS FIRST, bank_code NULLS FIRST,
                                        currency_code NULLS FIRST) AS BIGINT) AS rank, *
FROM d ORDER BY rank LIMIT 10
"""

_FORMATS = [("ACH", "ach"), ("CHEQUE", "cheque"), ("CREDIT CARD", "credit_card"), ("WIRE", "wire"),
            ("CASH", "cash"), ("REINVESTMENT", "reinvestment"), ("BITCOIN", "bitcoin")]

FORMAT_MIX_SQL = f"""{_FACT}
SELECT from_bank AS bank_code,
       {', '.join(f"CAST(count(*) FILTER (WHERE payment_format = '{v}') AS BIGINT) AS {n}" for v, n in _FORMATS)},
       CAST(count(*) FILTER (WHERE payment_format IS NOT NULL AND payment_format NOT IN
            ({', '.join(f"'{v}'" for v, _ in _FORMATS)})) AS BIGINT) AS other_format,
       CAST(count(*) FILTER (WHERE payment_format IS NULL) AS BIGINT) AS null_format
FROM fact WHERE from_bank IS NOT NULL GROUP BY 1
"""
