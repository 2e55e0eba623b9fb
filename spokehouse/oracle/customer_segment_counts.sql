-- uses: customer_spending
-- Customers per spending segment, largest first.
SELECT customer_segment, count(customer_key) AS total_customers
FROM (
    SELECT customer_key,
           CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
    FROM customer_spending
) labelled
GROUP BY customer_segment
ORDER BY total_customers DESC, customer_segment
