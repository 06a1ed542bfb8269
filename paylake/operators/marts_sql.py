"""Reference SQL (DuckDB dialect) stating what the staging model, the fact
and the report tables return.

The tests run these over the same input tables, registered as views under
their table names, and compare the rows with the Spark jobs.  Event times
are turned into UTC wall-clock timestamps first.
"""

# Unicode white space: RE2's \s covers ASCII only, so add the separators.
_EDGE_WS = r"'^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$'"

STAGED_PAYMENTS_SQL = f"""
SELECT timezone('UTC', "timestamp") AS transaction_ts, from_bank, from_account, to_bank,
       to_account, amount_received, receiving_currency, amount_paid, payment_currency,
       upper(regexp_replace(payment_format, {_EDGE_WS}, '', 'g')) AS payment_format,
       is_laundering
FROM payment_records
WHERE "timestamp" IS NOT NULL
"""

_AMOUNT_TEXT = """CASE WHEN amount_paid IS NULL THEN NULL
         WHEN isnan(amount_paid) THEN 'NaN'
         WHEN amount_paid = 'inf'::DOUBLE THEN 'Infinity'
         WHEN amount_paid = '-inf'::DOUBLE THEN '-Infinity'
         ELSE printf('%.6f', amount_paid) END"""

PAYMENT_FACT_SQL = f"""
WITH stg AS ({STAGED_PAYMENTS_SQL})
SELECT md5(concat_ws('-',
         coalesce(CAST(epoch_us(transaction_ts) AS VARCHAR), '<null>'),
         coalesce(from_account, '<null>'), coalesce(to_account, '<null>'),
         coalesce({_AMOUNT_TEXT}, '<null>'))) AS transaction_id,
       transaction_ts,
       CAST(transaction_ts AS DATE) AS transaction_date,
       CAST(hour(transaction_ts) AS BIGINT) AS transaction_hour,
       CAST(dayofweek(transaction_ts) + 1 AS BIGINT) AS day_of_week,
       from_bank, to_bank, from_account, to_account, payment_currency, receiving_currency,
       amount_paid, amount_received, payment_format, is_laundering,
       CASE WHEN amount_paid > 100000 AND NOT isnan(amount_paid) THEN 'High'
            WHEN amount_paid > 10000 AND NOT isnan(amount_paid) THEN 'Medium'
            ELSE 'Standard' END AS value_tier
FROM stg
"""

BANK_DIMENSION_SQL = f"""
WITH stg AS ({STAGED_PAYMENTS_SQL})
SELECT DISTINCT from_bank AS bank_code FROM stg
"""

CURRENCY_DIMENSION_SQL = f"""
WITH stg AS ({STAGED_PAYMENTS_SQL})
SELECT DISTINCT payment_currency AS currency_code FROM stg
"""

DAILY_TOTALS_SQL = f"""
WITH fact AS ({PAYMENT_FACT_SQL})
SELECT transaction_date, from_bank AS bank_code, payment_currency AS currency_code,
       count(*) AS total_transactions, sum(amount_paid) AS total_amount_paid,
       sum(amount_received) AS total_amount_received,
       avg(amount_paid) AS avg_transaction_amount
FROM fact GROUP BY ALL
"""

HOURLY_VOLUME_SQL = f"""
WITH fact AS ({PAYMENT_FACT_SQL})
SELECT transaction_date, transaction_hour, day_of_week, count(*) AS transaction_count,
       sum(amount_paid) AS total_amount, avg(amount_paid) AS avg_amount
FROM fact GROUP BY ALL
"""

CURRENCY_FLOW_SQL = f"""
WITH fact AS ({PAYMENT_FACT_SQL})
SELECT payment_currency AS source_currency, receiving_currency AS target_currency,
       count(*) AS transaction_count, sum(amount_paid) AS total_paid,
       sum(amount_received) AS total_received,
       avg(CASE WHEN amount_paid <> 0 THEN amount_received / amount_paid END) AS avg_exchange_rate
FROM fact GROUP BY ALL
"""

BANK_FLOW_SQL = f"""
WITH fact AS ({PAYMENT_FACT_SQL})
SELECT from_bank, to_bank, count(*) AS transaction_count, sum(amount_paid) AS total_amount,
       avg(amount_paid) AS avg_amount
FROM fact GROUP BY ALL
"""

RISK_SUMMARY_SQL = f"""
WITH fact AS ({PAYMENT_FACT_SQL}),
g AS (SELECT transaction_date, value_tier, payment_format, count(*) AS transaction_count,
             sum(amount_paid) AS total_amount,
             CAST(count(*) FILTER (WHERE is_laundering = 1) AS BIGINT) AS flagged_count
      FROM fact GROUP BY ALL)
SELECT *, floor((flagged_count * 20000 + transaction_count) / (2 * transaction_count)) / 100.0
          AS flag_rate_pct
FROM g
"""

DAILY_HEALTH_SQL = f"""
WITH fact AS ({PAYMENT_FACT_SQL})
SELECT transaction_date, min(transaction_hour) AS earliest_hour,
       max(transaction_hour) AS latest_hour, count(*) AS record_count,
       count(DISTINCT from_bank) AS unique_source_banks,
       count(DISTINCT to_bank) AS unique_dest_banks,
       count(DISTINCT payment_currency) AS unique_currencies,
       TIMESTAMP '2026-04-03 00:00:00' AS report_generated_at
FROM fact GROUP BY transaction_date
"""

BANK_DAILY_VOLUME_SQL = f"""
WITH daily AS ({DAILY_TOTALS_SQL})
SELECT transaction_date, bank_code, sum(total_amount_paid) AS daily_volume
FROM daily GROUP BY ALL
"""
