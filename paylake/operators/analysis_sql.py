"""Reference SQL (DuckDB dialect) for the payment and landing analyses."""

from paylake.operators.marts_sql import PAYMENT_FACT_SQL

_FACT = f"WITH fact AS ({PAYMENT_FACT_SQL})"
_PAID = "CASE WHEN NOT isnan(amount_paid) THEN amount_paid END"
_RECEIVED = "CASE WHEN NOT isnan(amount_received) THEN amount_received END"

_RAW = """timezone('UTC', "timestamp") AS "timestamp", from_bank, from_account, to_bank, to_account,
       amount_received, receiving_currency, amount_paid, payment_currency, payment_format,
       is_laundering"""

REPEATED_LOADS_SQL = f"""
WITH r AS (SELECT {_RAW}, ingestion_date FROM payment_records)
SELECT "timestamp", from_bank, from_account, to_bank, to_account, amount_received,
       receiving_currency, amount_paid, payment_currency, payment_format, is_laundering,
       count(*) AS copies, count(DISTINCT ingestion_date) AS landings,
       min(ingestion_date) AS first_ingestion_date, max(ingestion_date) AS last_ingestion_date
FROM r
GROUP BY "timestamp", from_bank, from_account, to_bank, to_account, amount_received,
         receiving_currency, amount_paid, payment_currency, payment_format, is_laundering
HAVING count(*) > 1
"""

LANDING_LAG_SQL = """
SELECT ingestion_date,
       CAST(ingestion_date - CAST(timezone('UTC', "timestamp") AS DATE) AS BIGINT) AS lag_days,
       count(*) AS row_count
FROM payment_records GROUP BY 1, 2
"""

NET_POSITION_SQL = f"""{_FACT},
s AS (SELECT transaction_date, from_bank AS bank_code, payment_currency AS currency_code,
             count(*) AS sent_count, coalesce(sum({_PAID}), 0.0) AS sent_amount
      FROM fact WHERE from_bank IS NOT NULL AND payment_currency IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT transaction_date, to_bank AS bank_code, receiving_currency AS currency_code,
             count(*) AS received_count, coalesce(sum({_RECEIVED}), 0.0) AS received_amount
      FROM fact WHERE to_bank IS NOT NULL AND receiving_currency IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(s.transaction_date, r.transaction_date) AS transaction_date,
       coalesce(s.bank_code, r.bank_code) AS bank_code,
       coalesce(s.currency_code, r.currency_code) AS currency_code,
       coalesce(sent_count, 0) AS sent_count, coalesce(sent_amount, 0.0) AS sent_amount,
       coalesce(received_count, 0) AS received_count,
       coalesce(received_amount, 0.0) AS received_amount,
       coalesce(received_amount, 0.0) - coalesce(sent_amount, 0.0) AS net_amount
FROM s FULL OUTER JOIN r ON s.transaction_date = r.transaction_date
     AND s.bank_code = r.bank_code AND s.currency_code = r.currency_code
"""

ACCOUNT_ACTIVITY_SQL = f"""{_FACT},
roles AS (SELECT from_account AS account, TRUE AS sent, to_account AS other, transaction_ts
          FROM fact WHERE from_account IS NOT NULL
          UNION ALL
          SELECT to_account, FALSE, from_account, transaction_ts
          FROM fact WHERE to_account IS NOT NULL)
SELECT account, count(*) FILTER (WHERE sent) AS sent_count,
       count(*) FILTER (WHERE NOT sent) AS received_count,
       count(DISTINCT other) FILTER (WHERE sent) AS payees,
       count(DISTINCT other) FILTER (WHERE NOT sent) AS payers,
       min(transaction_ts) AS first_seen, max(transaction_ts) AS last_seen
FROM roles GROUP BY account
"""

FAN_OUT_SQL = f"""{_FACT}
SELECT from_account, transaction_date, count(DISTINCT to_account) AS payee_count,
       count(*) AS payment_count, coalesce(sum({_PAID}), 0.0) AS total_paid,
       CAST(count(*) FILTER (WHERE is_laundering = 1) AS BIGINT) AS flagged_count
FROM fact WHERE from_account IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT to_account) >= 10
"""

AMOUNT_OUTLIERS_SQL = f"""{_FACT},
v AS (SELECT * FROM fact WHERE from_account IS NOT NULL AND amount_paid IS NOT NULL
      AND NOT isnan(amount_paid)),
ranked AS (SELECT from_account, amount_paid,
                  row_number() OVER (PARTITION BY from_account ORDER BY amount_paid) AS r,
                  count(*) OVER (PARTITION BY from_account) AS n
           FROM v),
med AS (SELECT from_account, n, amount_paid AS med FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT v.transaction_id, v.transaction_ts, v.from_account, v.amount_paid,
       med.med AS account_median, v.amount_paid / med.med AS ratio, med.n AS account_rows
FROM v JOIN med USING (from_account)
WHERE med.n >= 5 AND med.med > 0 AND v.amount_paid >= 20 * med.med
"""

DAILY_TOP_SENDERS_SQL = f"""{_FACT},
p AS (SELECT transaction_date, from_bank AS bank_code, count(*) AS transaction_count,
             coalesce(sum({_PAID}), 0.0) AS total_amount
      FROM fact WHERE from_bank IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY transaction_date
                     ORDER BY transaction_count DESC, bank_code) AS BIGINT) AS rank FROM p)
SELECT transaction_date, rank, bank_code, transaction_count, total_amount FROM r WHERE rank <= 3
"""

RUNNING_BANK_VOLUME_SQL = f"""{_FACT},
p AS (SELECT from_bank AS bank_code, transaction_date, count(*) AS daily_count,
             coalesce(sum({_PAID}), 0.0) AS daily_amount
      FROM fact WHERE from_bank IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(daily_count) OVER w AS BIGINT) AS cumulative_count,
       sum(daily_amount) OVER w AS cumulative_amount
FROM p WINDOW w AS (PARTITION BY bank_code ORDER BY transaction_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WEEKLY_CURRENCY_CHANGE_SQL = f"""{_FACT},
w AS (SELECT payment_currency AS currency_code,
             CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
             count(*) AS transaction_count
      FROM fact WHERE payment_currency IS NOT NULL GROUP BY 1, 2)
SELECT a.currency_code, a.week_start, a.transaction_count,
       coalesce(b.transaction_count, 0) AS prev_week_count,
       CASE WHEN coalesce(b.transaction_count, 0) > 0 THEN
            sign(a.transaction_count - b.transaction_count)
            * floor((abs(a.transaction_count - b.transaction_count) * 20000 + b.transaction_count)
                    / (2 * b.transaction_count)) / 100.0 END AS change_pct
FROM w a LEFT JOIN w b ON a.currency_code = b.currency_code
     AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

KEPT_LANDINGS_SQL = """
WITH kept AS (SELECT *, row_number() OVER (PARTITION BY ingestion_date, object_path
                                           ORDER BY landed_at DESC, delivery_id DESC) AS r
              FROM deliveries),
sizes AS (SELECT delivery_id, count(*) AS line_count,
                 CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS byte_count
          FROM delivery_lines GROUP BY 1)
SELECT k.ingestion_date, k.object_path, k.delivery_id, k.codec,
       coalesce(s.line_count, 0) AS line_count, coalesce(s.byte_count, 0) AS byte_count
FROM kept k LEFT JOIN sizes s USING (delivery_id) WHERE k.r = 1
"""

SEND_FORECAST_SQL = f"""{_FACT},
d AS (SELECT from_bank AS bank_code, transaction_date, count(*) AS n,
             coalesce(sum({_PAID}), 0.0) AS amount
      FROM fact WHERE from_bank IS NOT NULL GROUP BY 1, 2),
last AS (SELECT max(transaction_date) AS last_day FROM d),
recent AS (SELECT d.*, dayofweek(transaction_date) AS dow FROM d, last
           WHERE transaction_date >= last_day - 27),
avg_dow AS (SELECT bank_code, dow, sum(n) / 4.0 AS c, sum(amount) / 4.0 AS a
            FROM recent GROUP BY 1, 2),
future AS (SELECT CAST(last_day + CAST(i AS INTEGER) AS DATE) AS forecast_date,
                  dayofweek(CAST(last_day + CAST(i AS INTEGER) AS DATE)) AS dow
           FROM last, range(1, 8) t(i)),
banks AS (SELECT DISTINCT bank_code FROM d)
SELECT b.bank_code, f.forecast_date, coalesce(a.c, 0.0) AS forecast_count,
       coalesce(a.a, 0.0) AS forecast_amount
FROM banks b CROSS JOIN future f LEFT JOIN avg_dow a ON a.bank_code = b.bank_code AND a.dow = f.dow
"""

PAIR_VELOCITY_SQL = f"""{_FACT},
h AS (SELECT from_bank, to_bank, transaction_date, transaction_hour, count(*) AS transaction_count
      FROM fact WHERE from_bank IS NOT NULL AND to_bank IS NOT NULL GROUP BY 1, 2, 3, 4),
d AS (SELECT min(transaction_date) AS first_day FROM h)
SELECT a.from_bank, a.to_bank, a.transaction_date, a.transaction_hour, a.transaction_count,
       coalesce(sum(b.transaction_count), 0) / greatest(1, least(28, a.transaction_date - any_value(first_day))) AS trailing_mean,
       CASE WHEN coalesce(sum(b.transaction_count), 0) > 0
            THEN a.transaction_count / (sum(b.transaction_count) / greatest(1, least(28, a.transaction_date - any_value(first_day)))) END AS burst_ratio
FROM h a CROSS JOIN d LEFT JOIN h b
  ON a.from_bank = b.from_bank AND a.to_bank = b.to_bank AND a.transaction_hour = b.transaction_hour
 AND b.transaction_date BETWEEN a.transaction_date - 28 AND a.transaction_date - 1
GROUP BY a.from_bank, a.to_bank, a.transaction_date, a.transaction_hour, a.transaction_count
"""
