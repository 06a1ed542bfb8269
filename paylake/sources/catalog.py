"""Built tables under names that SQL can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.columns import EDGE_SPACE
from paylake.sources import sinks


def staging_view(namespace: str) -> str:
    """The staged payments, as SQL over the published raw table."""
    return f"""
    SELECT timestamp AS transaction_ts, from_bank, from_account, to_bank, to_account,
           try_cast(amount_received AS double) AS amount_received, receiving_currency,
           try_cast(amount_paid AS double) AS amount_paid, payment_currency,
           upper(regexp_replace(payment_format, r'{EDGE_SPACE}', '')) AS payment_format,
           try_cast(is_laundering AS bigint) AS is_laundering
    FROM {namespace}.transactions WHERE timestamp IS NOT NULL"""


def publish_tables(spark: SparkSession, namespace: str, folder: str,
                   tables: dict[str, DataFrame]) -> DataFrame:
    """Store ``tables`` below ``folder``, name them in ``namespace`` and list them.

    ``tables`` must hold ``transactions``, the raw payments, on which the view
    ``stg_transactions`` is defined.  A table keeps its old rows until its new
    ones are stored in full.  Running again replaces what each name shows.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{folder}'")
    for name, df in tables.items():
        path = f"{folder}/{name}"
        sinks.write_table(df, path)
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")  # the name only, not its files
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.stg_transactions AS {staging_view(namespace)}")
    kinds = {name: "table" for name in tables} | {"stg_transactions": "view"}
    listed = [(name, kind, sorted(spark.table(f"{namespace}.{name}").columns),
               spark.table(f"{namespace}.{name}").count()) for name, kind in kinds.items()]
    return spark.createDataFrame(
        listed, "table_name string, table_type string, column_names array<string>, row_count bigint")
