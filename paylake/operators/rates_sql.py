"""Reference SQL (DuckDB dialect) for payments in US dollars."""

from paylake.operators.marts_sql import PAYMENT_FACT_SQL

_RATED = f"""WITH fact AS ({PAYMENT_FACT_SQL}),
valid AS (SELECT currency_code, rate_date, usd_per_unit FROM currency_rates
          WHERE usd_per_unit > 0 AND isfinite(usd_per_unit)),
pairs AS (SELECT DISTINCT payment_currency AS currency_code, transaction_date AS day FROM fact
          UNION SELECT DISTINCT receiving_currency, transaction_date FROM fact),
rate AS (SELECT p.currency_code, p.day, arg_max(v.usd_per_unit, v.rate_date) AS rate
         FROM pairs p JOIN valid v ON v.currency_code = p.currency_code AND v.rate_date <= p.day
         GROUP BY 1, 2),
rated AS (SELECT fact.*, a.rate AS paid_rate, b.rate AS received_rate FROM fact
          LEFT JOIN rate a ON a.currency_code = payment_currency AND a.day = transaction_date
          LEFT JOIN rate b ON b.currency_code = receiving_currency AND b.day = transaction_date),
converted AS (SELECT * EXCLUDE (paid_rate, received_rate), amount_paid * paid_rate AS amount_paid_usd,
                     amount_received * received_rate AS amount_received_usd FROM rated)"""

USD_FACT_SQL = f"""{_RATED}
SELECT *, CASE WHEN isnan(amount_paid_usd) THEN 'Standard' WHEN amount_paid_usd > 100000 THEN 'High'
               WHEN amount_paid_usd > 10000 THEN 'Medium' ELSE 'Standard' END AS value_tier_usd
FROM converted
"""

RATE_BREAKS_SQL = f"""{_RATED},
e AS (SELECT *, amount_paid * paid_rate / received_rate AS expected_received FROM rated
      WHERE payment_currency <> receiving_currency AND isfinite(amount_paid) AND isfinite(amount_received))
SELECT transaction_id, transaction_ts, from_bank, to_bank, payment_currency, receiving_currency,
       amount_paid, amount_received, expected_received,
       (amount_received - expected_received) * received_rate AS difference_usd
FROM e WHERE abs(amount_received - expected_received) > 0.02 * abs(expected_received)
         AND abs(amount_received - expected_received) > 0.01
"""

PASS_THROUGH_SQL = f"""{_RATED},
moved AS (SELECT DISTINCT * FROM converted WHERE from_account IS DISTINCT FROM to_account),
received AS (SELECT to_account AS account, transaction_date, sum(amount_received_usd) AS received_usd
             FROM moved WHERE to_account IS NOT NULL AND isfinite(amount_received_usd) GROUP BY 1, 2),
matched AS (SELECT r.account, r.transaction_date, r.received_usd, sum(m.amount_paid_usd) AS sent_usd
            FROM received r JOIN moved m ON m.from_account = r.account
             AND m.transaction_date BETWEEN r.transaction_date AND r.transaction_date + 2
             AND isfinite(m.amount_paid_usd)
            WHERE r.received_usd > 10000 GROUP BY 1, 2, 3)
SELECT *, sent_usd / received_usd AS pass_ratio FROM matched
WHERE sent_usd BETWEEN 0.9 * received_usd AND 1.1 * received_usd
"""

SETTLEMENT_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  row_number() OVER (PARTITION BY "timestamp", from_bank, from_account, to_bank, to_account,
                      amount_received, receiving_currency, amount_paid, payment_currency, payment_format,
                      is_laundering ORDER BY ingestion_date NULLS LAST) AS copy,
                  from_bank, payment_currency, ingestion_date,
                  CASE WHEN NOT isnan(amount_paid) THEN amount_paid ELSE 0 END AS paid
           FROM payment_records WHERE "timestamp" IS NOT NULL),
k AS (SELECT *, CASE WHEN copy > 1 THEN 'repeated' WHEN ingestion_date <= day + 1 THEN 'on time'
                     ELSE 'late' END AS kind FROM r)
SELECT day AS transaction_date, from_bank AS bank_code, payment_currency AS currency_code,
       count(*) FILTER (kind = 'on time') AS on_time_count, count(*) FILTER (kind = 'late') AS late_count,
       count(*) FILTER (kind = 'repeated') AS repeated_count,
       coalesce(sum(paid) FILTER (kind = 'on time'), 0) AS on_time_amount,
       coalesce(sum(paid) FILTER (kind = 'late'), 0) AS late_amount,
       coalesce(sum(paid) FILTER (kind = 'repeated'), 0) AS repeated_amount
FROM k GROUP BY 1, 2, 3
"""
