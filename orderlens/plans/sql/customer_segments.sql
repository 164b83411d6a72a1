-- Per-customer metrics and the four segment labels against median, mean and as_of.
SELECT customer_id, total_orders, total_revenue, last_purchase_date,
  CASE WHEN total_orders = 1 THEN 'New Customer' WHEN total_orders >= 3 THEN 'Loyal Repeat'
       ELSE 'Occasional Repeat' END AS customer_lifecycle,
  CASE WHEN total_revenue * revenue_n >= revenue_sum THEN 'High Value'
       WHEN total_revenue >= median_revenue THEN 'Medium Value' ELSE 'Low Value' END AS spending_tier,
  CASE WHEN last_purchase_date >= m3 THEN 'Active' WHEN last_purchase_date >= m6 THEN 'At Risk'
       ELSE 'Inactive' END AS engagement_status,
  CASE WHEN total_orders >= 3 AND total_revenue * revenue_n >= revenue_sum AND last_purchase_date >= m3
         THEN 'VIP - Retain & Grow'
       WHEN total_orders >= 2 AND total_revenue >= median_revenue AND last_purchase_date >= m6
         THEN 'Core - Nurture'
       WHEN total_orders = 1 AND last_purchase_date >= m3 THEN 'New - Convert to Repeat'
       WHEN total_revenue * revenue_n >= revenue_sum AND last_purchase_date < m6 THEN 'Churned VIP - Win Back'
       ELSE 'Standard - Engage' END AS action_segment
FROM customer_metrics CROSS JOIN segment_benchmarks -- one row
ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST
