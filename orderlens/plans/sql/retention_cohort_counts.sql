-- Distinct buyers per first-purchase month and calendar months since it.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1 AND customer_id IS NOT NULL
), first_purchase AS (
  SELECT customer_id, trunc(CAST(min(order_purchase_timestamp) AS DATE), 'MM') AS cohort_month
  FROM cur GROUP BY customer_id
), activity AS (
  SELECT f.customer_id, f.cohort_month,
         CAST(12 * (year(trunc(CAST(c.order_purchase_timestamp AS DATE), 'MM')) - year(f.cohort_month))
              + month(trunc(CAST(c.order_purchase_timestamp AS DATE), 'MM')) - month(f.cohort_month)
              AS BIGINT) AS month_number
  FROM cur c JOIN first_purchase f ON c.customer_id = f.customer_id
)
SELECT cohort_month, month_number, count(DISTINCT customer_id) AS active_customers
FROM activity GROUP BY cohort_month, month_number
ORDER BY cohort_month ASC NULLS LAST, month_number ASC NULLS LAST
