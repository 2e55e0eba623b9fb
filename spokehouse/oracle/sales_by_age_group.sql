-- uses: report_customers
-- Customers and sales per age group of the customer report.
SELECT age_group, count(customer_number) AS total_customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM report_customers
GROUP BY age_group
