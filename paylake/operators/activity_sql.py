"""Reference SQL (DuckDB dialect) for account activity, repeated payments, bank
volume shifts, settlement transfers, statements and go-betweens."""

from paylake.operators.marts_sql import PAYMENT_FACT_SQL

ACTIVITY_SESSIONS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({PAYMENT_FACT_SQL})),
e AS (SELECT from_account AS account, transaction_ts AS ts, 1 AS sent, 0 AS received FROM f
      UNION ALL SELECT to_account, transaction_ts, 0, 1 FROM f),
g AS (SELECT *, lag(ts) OVER (PARTITION BY account ORDER BY ts) AS earlier FROM e WHERE account IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN earlier IS NULL OR ts - earlier > INTERVAL 24 HOUR THEN 1 ELSE 0 END)
             OVER (PARTITION BY account ORDER BY ts) AS spell FROM g),
r AS (SELECT account, spell, min(ts) AS session_start, max(ts) AS session_end,
             sum(sent)::BIGINT AS sent_count, sum(received)::BIGINT AS received_count
      FROM s GROUP BY account, spell)
SELECT account, session_start, session_end, sent_count, received_count,
       (epoch_us(session_start) - epoch_us(lag(session_end) OVER (PARTITION BY account ORDER BY spell)))
       // 1000000 AS quiet_seconds
FROM r
"""

NEAR_REPEATS_SQL = f"""
WITH p AS (SELECT transaction_id, payment_currency, transaction_ts, from_account, to_account,
                  min(amount_paid) AS amount_paid, min(amount_paid)::DECIMAL(38, 6) AS exact
           FROM ({PAYMENT_FACT_SQL})
           WHERE from_account IS NOT NULL AND to_account IS NOT NULL AND payment_currency IS NOT NULL
             AND isfinite(amount_paid) AND amount_paid > 0
           GROUP BY ALL)
SELECT b.transaction_id, b.payment_currency, b.transaction_ts, b.from_account, b.to_account, b.amount_paid,
       count(*) AS earlier_count,
       arg_max(a.transaction_id, (a.transaction_ts, a.exact)) AS repeats_id
FROM p a JOIN p b USING (from_account, to_account, payment_currency)
WHERE b.transaction_ts - a.transaction_ts BETWEEN INTERVAL 0 MINUTE AND INTERVAL 30 MINUTE
  AND (a.transaction_ts < b.transaction_ts OR a.exact < b.exact)
  AND abs(a.exact - b.exact) * 100 <= greatest(a.exact, b.exact)
GROUP BY ALL
"""

VOLUME_SHIFTS_SQL = f"""
WITH f AS ({PAYMENT_FACT_SQL}),
d AS (SELECT transaction_date AS day, count(*) AS n FROM f GROUP BY 1),
b AS (SELECT from_bank AS bank_code, count(*) AS total FROM f WHERE from_bank IS NOT NULL GROUP BY 1),
x AS (SELECT from_bank AS bank_code, transaction_date AS day, count(*) AS sent FROM f GROUP BY ALL),
g AS (SELECT bank_code, day, n, total, coalesce(sent, 0) AS sent, (SELECT sum(n) FROM d) AS everything
      FROM b CROSS JOIN d LEFT JOIN x USING (bank_code, day)),
r AS (SELECT *, sent * everything - total * n AS gap,
             abs(sum(sent * everything - total * n) OVER w) AS strayed, sum(sent) OVER w AS before,
             sum(n) OVER w AS all_before, lead(day) OVER (PARTITION BY bank_code ORDER BY day) AS next_day
      FROM g WINDOW w AS (PARTITION BY bank_code ORDER BY day)),
s AS (SELECT *, sqrt(sum(gap::DOUBLE * gap) OVER (PARTITION BY bank_code)) AS spread,
             row_number() OVER (PARTITION BY bank_code ORDER BY strayed DESC, day) AS place FROM r)
SELECT bank_code, CASE WHEN spread > 0 THEN next_day END AS shift_date,
       CASE WHEN spread > 0 THEN strayed / spread ELSE 0 END AS shift_score,
       CASE WHEN spread > 0 THEN 100.0 * before / all_before END AS share_before_pct,
       CASE WHEN spread > 0 THEN 100.0 * (total - before) / (everything - all_before) END AS share_after_pct,
       spread > 0 AND strayed / spread > 1.95 AS shifted
FROM s WHERE place = 1
"""

SETTLEMENT_TRANSFERS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({PAYMENT_FACT_SQL})
           WHERE from_bank IS NOT NULL AND to_bank IS NOT NULL AND payment_currency IS NOT NULL
             AND isfinite(amount_paid) AND abs(amount_paid) < 1e20),
m AS (SELECT transaction_date, payment_currency AS currency_code, to_bank AS bank,
             amount_paid::DECIMAL(38, 6) AS amount FROM f
      UNION ALL SELECT transaction_date, payment_currency, from_bank, -(amount_paid::DECIMAL(38, 6)) FROM f),
p AS (SELECT transaction_date, currency_code, bank, sum(amount) AS position FROM m GROUP BY ALL
      HAVING sum(amount) <> 0),
s AS (SELECT *, sum(abs(position)) OVER (PARTITION BY transaction_date, currency_code, position < 0
                                         ORDER BY bank) AS upto FROM p)
SELECT transaction_date, currency_code, a.bank AS from_bank, b.bank AS to_bank,
       least(a.upto, b.upto) - greatest(a.upto - abs(a.position), b.upto - b.position) AS transfer_amount
FROM s a JOIN s b USING (transaction_date, currency_code)
WHERE a.position < 0 AND b.position > 0
  AND least(a.upto, b.upto) > greatest(a.upto - abs(a.position), b.upto - b.position)
"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({PAYMENT_FACT_SQL})),
e AS (SELECT from_account AS account, payment_currency AS currency_code, transaction_ts, transaction_id,
             'debit' AS side, to_account AS counterparty, amount_paid AS amount, -1 AS sign FROM f
      UNION ALL SELECT to_account, receiving_currency, transaction_ts, transaction_id, 'credit', from_account,
             amount_received, 1 FROM f)
SELECT account, currency_code, transaction_ts, transaction_id, side, counterparty, amount,
       sum(CASE WHEN isfinite(amount) AND abs(amount) < 1e20 THEN sign * amount::DECIMAL(38, 6) ELSE 0 END)
           OVER (PARTITION BY account, currency_code ORDER BY transaction_ts
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_to_date
FROM e WHERE account IS NOT NULL
"""

GO_BETWEENS_SQL = f"""
WITH p AS (SELECT DISTINCT from_account, to_account, transaction_ts AS ts FROM ({PAYMENT_FACT_SQL})
           WHERE from_account <> to_account),
l AS (SELECT a.from_account AS a, a.to_account AS m, b.to_account AS c, a.ts AS t1, b.ts AS t2
      FROM p a JOIN p b ON b.from_account = a.to_account AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 168 HOUR
      WHERE a.from_account <> b.to_account),
w AS (SELECT s.a, s.c, s.t1 AS window_start, list_sort(list(DISTINCT l.m)) AS go_betweens
      FROM (SELECT DISTINCT a, c, t1 FROM l) s JOIN l ON l.a = s.a AND l.c = s.c AND l.t1 >= s.t1
           AND l.t2 <= s.t1 + INTERVAL 168 HOUR
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY a, c ORDER BY len(go_betweens) DESC, window_start) AS place FROM w)
SELECT a AS from_account, c AS to_account, len(go_betweens) AS go_between_count, window_start, go_betweens
FROM r WHERE place = 1 AND len(go_betweens) > 1
"""
