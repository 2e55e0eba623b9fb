-- uses: cleansed_sales
WITH dated AS (
    SELECT sls_cust_id AS id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, sls_sales AS amount,
           CAST(date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id)) AS DATE) AS cohort
    FROM cleansed_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT id) AS members FROM dated GROUP BY cohort)
SELECT cohort AS cohort_month, date_diff('month', cohort, month) AS months_since, members AS cohort_customers,
       count(DISTINCT id) AS active_customers, count(DISTINCT id) / members AS retention, sum(amount) AS total_sales
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, month, members
