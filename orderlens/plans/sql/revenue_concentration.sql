-- Equal-count revenue buckets (1 = top spenders) and each bucket's share of revenue.
WITH summary AS (
  SELECT revenue_quintile, count(*) AS customers, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue
  FROM customer_revenue_quintile GROUP BY revenue_quintile
)
SELECT revenue_quintile, customers, total_revenue,
       CAST(round(try_divide(CAST(total_revenue * 10000 AS DECIMAL(20,0)),
                             CAST(sum(total_revenue) OVER () * 100 AS DECIMAL(20,0))), 2) AS DOUBLE)
         AS pct_of_total_revenue
FROM summary ORDER BY revenue_quintile
