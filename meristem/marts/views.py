"""Temporary views over the staged tables, and the SQL implementation of the daily mart."""

from pyspark.sql import DataFrame

from meristem.definitions import ACTIVATION, COMPLETED
from meristem.models.warehouse import StagedTables

OBSERVED_DAILY_GROWTH = """
WITH stacked (date, source, id, amount) AS (
    SELECT order_date, 'order', CAST(IF(order_status = :completed, order_id, NULL) AS STRING),
           IF(order_status = :completed, amount, NULL)
    FROM stg_orders
    UNION ALL
    SELECT signup_date, 'signup', CAST(customer_id AS STRING), NULL
    FROM stg_customers
    UNION ALL
    SELECT event_date, 'event', CAST(IF(event_type = :activation, customer_id, NULL) AS STRING),
           NULL
    FROM stg_marketing_events
),
per_id AS (
    SELECT date, source, IF(date IS NULL, NULL, id) AS counted_id,
           sum(amount) FILTER (WHERE date IS NOT NULL) AS amount
    FROM stacked
    GROUP BY ALL
),
per_day AS (
    SELECT date,
           count(counted_id) FILTER (WHERE source = 'signup') AS new_customers,
           count(counted_id) FILTER (WHERE source = 'event') AS activated_customers,
           count(counted_id) FILTER (WHERE source = 'order') AS completed_orders,
           sum(amount) AS amount
    FROM per_id
    GROUP BY date
)
SELECT date, new_customers, activated_customers, completed_orders,
       CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS gross_revenue,
       try_divide(nullif(activated_customers, 0), new_customers) AS activation_rate,
       try_divide(CAST(amount AS DOUBLE), completed_orders) AS average_order_value
FROM per_day
ORDER BY date NULLS LAST
"""


def register_views(staged: StagedTables) -> None:
    """Offer ``stg_customers``, ``stg_orders`` and ``stg_marketing_events`` to ``spark.sql``."""
    for dataset, df in staged.by_dataset().items():
        df.createOrReplaceTempView(dataset.staged_table)


def observed_daily_growth(staged: StagedTables) -> DataFrame:
    """Register the views and build the daily mart from them in SQL.

    Unlike the gap-filled mart, it returns only observed dates, adds one empty row if any date is
    null, and leaves a ratio null rather than 0 on days without activations or without amounts.
    """
    register_views(staged)
    sql_params = {"completed": COMPLETED, "activation": ACTIVATION}
    return staged.customers.sparkSession.sql(OBSERVED_DAILY_GROWTH, args=sql_params)
