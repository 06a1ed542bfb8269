"""Reference SQL (DuckDB dialect) for graph queries that SQL can state."""

from paylake.operators.marts_sql import PAYMENT_FACT_SQL

_FACT = f"WITH RECURSIVE fact AS ({PAYMENT_FACT_SQL})"

EXPOSURE_HOPS_SQL = f"""{_FACT},
rows_ AS (SELECT * FROM fact WHERE from_account IS NOT NULL AND to_account IS NOT NULL),
e AS (SELECT DISTINCT from_account AS src, to_account AS dst FROM rows_),
h0 AS (SELECT DISTINCT from_account AS account FROM rows_ WHERE is_laundering = 1),
h1 AS (SELECT DISTINCT e.dst AS account FROM e JOIN h0 ON e.src = h0.account
       WHERE e.dst NOT IN (SELECT account FROM h0)),
h2 AS (SELECT DISTINCT e.dst AS account FROM e JOIN h1 ON e.src = h1.account
       WHERE e.dst NOT IN (SELECT account FROM h0) AND e.dst NOT IN (SELECT account FROM h1))
SELECT account, CAST(0 AS BIGINT) AS hops FROM h0
UNION ALL SELECT account, 1 FROM h1
UNION ALL SELECT account, 2 FROM h2
"""

FLAGGED_COMPONENTS_SQL = f"""{_FACT},
flagged AS (SELECT from_account, to_account FROM fact
            WHERE is_laundering = 1 AND from_account IS NOT NULL AND to_account IS NOT NULL),
e AS (SELECT from_account AS a, to_account AS b FROM flagged
      UNION SELECT to_account, from_account FROM flagged),
nodes AS (SELECT a AS node FROM e UNION SELECT b FROM e),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT reach.node, e.b FROM reach JOIN e ON reach.other = e.a),
comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node),
sizes AS (SELECT component_id, count(*) AS component_size FROM comp GROUP BY 1),
pays AS (SELECT c.component_id, count(*) AS component_payments
         FROM flagged f JOIN comp c ON f.from_account = c.node GROUP BY 1)
SELECT c.node AS account, c.component_id, s.component_size, coalesce(p.component_payments, 0)
       AS component_payments
FROM comp c JOIN sizes s USING (component_id) LEFT JOIN pays p USING (component_id)
"""
