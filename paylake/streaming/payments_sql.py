"""Reference SQL (DuckDB dialect) for the streams over raw payments.

Stated over the whole table: landing dates are taken in ascending order,
each as one batch, which is what the stream handlers reproduce however the
files are grouped into micro-batches.
"""

from paylake.operators.marts_sql import STAGED_PAYMENTS_SQL

_FACT_COLS = """transaction_id, transaction_ts, transaction_date, transaction_hour, day_of_week,
       from_bank, to_bank, from_account, to_account, payment_currency, receiving_currency,
       amount_paid, amount_received, payment_format, is_laundering, value_tier"""

# The fact built from staging, keeping each row's landing date.
_KEYED_WITH_DATE = STAGED_PAYMENTS_SQL.replace(
    "is_laundering\nFROM payment_records", "is_laundering, ingestion_date\nFROM payment_records")

_FACT_WITH_DATE = f"""
WITH stg AS ({_KEYED_WITH_DATE})
SELECT md5(concat_ws('-',
         coalesce(CAST(epoch_us(transaction_ts) AS VARCHAR), '<null>'),
         coalesce(from_account, '<null>'), coalesce(to_account, '<null>'),
         coalesce(CASE WHEN amount_paid IS NULL THEN NULL
                       WHEN isnan(amount_paid) THEN 'NaN'
                       ELSE printf('%.6f', amount_paid) END, '<null>'))) AS transaction_id,
       transaction_ts, CAST(transaction_ts AS DATE) AS transaction_date,
       CAST(hour(transaction_ts) AS BIGINT) AS transaction_hour,
       CAST(dayofweek(transaction_ts) + 1 AS BIGINT) AS day_of_week,
       from_bank, to_bank, from_account, to_account, payment_currency, receiving_currency,
       amount_paid, amount_received, payment_format, is_laundering,
       CASE WHEN amount_paid > 100000 AND NOT isnan(amount_paid) THEN 'High'
            WHEN amount_paid > 10000 AND NOT isnan(amount_paid) THEN 'Medium'
            ELSE 'Standard' END AS value_tier,
       ingestion_date
FROM stg
"""

STREAMED_FACT_SQL = f"""
WITH f AS ({_FACT_WITH_DATE}),
d AS (SELECT ingestion_date, max(transaction_ts) AS m FROM f GROUP BY 1),
t AS (SELECT ingestion_date, max(m) OVER (ORDER BY ingestion_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d)
SELECT {_FACT_COLS}
FROM f JOIN t USING (ingestion_date)
WHERE t.before IS NULL OR f.transaction_ts > t.before
"""

STREAMED_HOURLY_SQL = """
WITH r AS (SELECT timezone('UTC', "timestamp") AS ts, amount_paid, ingestion_date
           FROM payment_records WHERE "timestamp" IS NOT NULL),
d AS (SELECT ingestion_date, max(ts) AS m FROM r GROUP BY 1),
t AS (SELECT ingestion_date, max(m) OVER (ORDER BY ingestion_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d)
SELECT CAST(ts AS DATE) AS transaction_date, CAST(hour(ts) AS BIGINT) AS transaction_hour,
       count(*) AS transaction_count,
       coalesce(sum(CASE WHEN NOT isnan(amount_paid) THEN amount_paid END), 0.0) AS total_amount
FROM r JOIN t USING (ingestion_date)
WHERE t.before IS NULL OR r.ts >= t.before - INTERVAL 24 HOUR
GROUP BY 1, 2
"""

STREAMED_QUALITY_SQL = """
SELECT ingestion_date, 'expect_column_values_to_not_be_null' AS expectation, 'timestamp' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS unexpected_count,
       count(*) FILTER (WHERE "timestamp" IS NULL) = 0 AS success
FROM payment_records GROUP BY 1
UNION ALL
SELECT ingestion_date, 'expect_column_values_to_not_be_null', 'from_bank', count(*),
       count(*) FILTER (WHERE from_bank IS NULL), count(*) FILTER (WHERE from_bank IS NULL) = 0
FROM payment_records GROUP BY 1
UNION ALL
SELECT ingestion_date, 'expect_column_values_to_not_be_null', 'amount_paid', count(*),
       count(*) FILTER (WHERE amount_paid IS NULL), count(*) FILTER (WHERE amount_paid IS NULL) = 0
FROM payment_records GROUP BY 1
UNION ALL
SELECT ingestion_date, 'expect_column_values_to_be_positive', 'amount_paid', count(*),
       count(*) FILTER (WHERE amount_paid < 0 AND NOT isnan(amount_paid)),
       count(*) FILTER (WHERE amount_paid < 0 AND NOT isnan(amount_paid)) = 0
FROM payment_records GROUP BY 1
UNION ALL
SELECT ingestion_date, 'expect_column_values_to_be_positive', 'amount_received', count(*),
       count(*) FILTER (WHERE amount_received < 0 AND NOT isnan(amount_received)),
       count(*) FILTER (WHERE amount_received < 0 AND NOT isnan(amount_received)) = 0
FROM payment_records GROUP BY 1
UNION ALL
SELECT ingestion_date, 'expect_column_values_to_be_in_set', 'is_laundering', count(is_laundering),
       count(*) FILTER (WHERE is_laundering NOT IN (0, 1)),
       count(*) FILTER (WHERE is_laundering NOT IN (0, 1)) = 0
FROM payment_records GROUP BY 1
UNION ALL
SELECT ingestion_date, 'expect_table_row_count_to_be_between', NULL, count(*), NULL, count(*) >= 1
FROM payment_records GROUP BY 1
"""

STREAMED_ALERTS_SQL = f"""
WITH f AS ({_FACT_WITH_DATE}),
flagged AS (SELECT * FROM f WHERE is_laundering = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
                 ORDER BY ingestion_date, from_bank NULLS FIRST, to_bank NULLS FIRST) AS r
           FROM flagged)
SELECT transaction_id, ingestion_date AS first_ingestion_date, transaction_ts, from_account,
       to_account, amount_paid, from_bank, to_bank
FROM ranked WHERE r = 1
"""

# Every chain of up to seven payments is followed from its first one.
CYCLE_ALERTS_SQL = f"""
WITH RECURSIVE f AS ({_FACT_WITH_DATE}),
p AS (SELECT transaction_id, transaction_ts, from_account, to_account,
             min(amount_paid) AS amount_paid, min(ingestion_date) AS landed
      FROM f WHERE from_account <> to_account GROUP BY ALL),
chain(sender, started, last, account, reached, complete, payments) AS (
    SELECT from_account, transaction_ts, transaction_id, to_account, transaction_ts, landed, 1 FROM p
    UNION ALL
    SELECT sender, started, p.transaction_id, p.to_account, p.transaction_ts,
           greatest(complete, p.landed), payments + 1
    FROM chain JOIN p ON p.from_account = chain.account AND p.transaction_ts > reached
         AND p.transaction_ts <= started + INTERVAL 168 HOUR
    WHERE payments < 7),
closed AS (SELECT last, complete, payments,
                  row_number() OVER (PARTITION BY last ORDER BY complete, payments) AS place
           FROM chain WHERE account = sender)
SELECT transaction_id, complete AS alert_date, payments AS cycle_length, transaction_ts, from_account,
       to_account, amount_paid
FROM closed JOIN p ON p.transaction_id = closed.last WHERE place = 1
"""
