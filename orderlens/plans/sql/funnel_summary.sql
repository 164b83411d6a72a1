-- Four independent funnel stages over current orders, as shares of registered customers.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1
), reg AS (SELECT count(DISTINCT customer_id) AS n FROM customers),
per AS (
  SELECT customer_id, count(*) AS orders,
         max(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END) AS d
  FROM cur GROUP BY customer_id
), st AS (
  SELECT count(customer_id) AS ordered,
         count(CASE WHEN customer_id IS NOT NULL AND d = 1 THEN 1 END) AS delivered,
         count(CASE WHEN orders >= 2 THEN 1 END) AS rep
  FROM per
), stages AS (
  SELECT 'Registered customers' AS stage, n AS customers, n AS reg FROM reg
  UNION ALL SELECT 'Placed any order', ordered, n FROM st CROSS JOIN reg
  UNION ALL SELECT 'Delivered order', delivered, n FROM st CROSS JOIN reg
  UNION ALL SELECT 'Repeat purchasers (>1 order)', rep, n FROM st CROSS JOIN reg
)
SELECT stage, CAST(customers AS BIGINT) AS customers,
       CASE WHEN stage = 'Registered customers' THEN 100.0D
            ELSE CAST(round(try_divide(CAST(customers * 100 AS DECIMAL(20,0)), CAST(reg AS DECIMAL(20,0))), 2)
                      AS DOUBLE) END AS pct_of_total
FROM stages ORDER BY stage
