-- uses: cleansed_sales
-- Days whose sales differ from the median of the 28 days before by more than 5 times their median deviation.
WITH days AS (
    SELECT CAST(day AS DATE) AS order_date, CAST(coalesce(sales, 0) AS BIGINT) AS total_sales
    FROM (SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY)) AS day FROM cleansed_sales) calendar
    LEFT JOIN (SELECT sls_order_dt, sum(sls_sales) AS sales FROM cleansed_sales GROUP BY sls_order_dt) sold
           ON sold.sls_order_dt = day
), pairs AS (
    SELECT d.order_date, d.total_sales, b.total_sales AS earlier_sales
    FROM days d JOIN days b ON b.order_date BETWEEN d.order_date - 28 AND d.order_date - 1
), expected AS (
    SELECT order_date, median(earlier_sales) AS expected_sales
    FROM pairs GROUP BY order_date HAVING count(*) = 28
), spreads AS (
    SELECT order_date, total_sales, expected_sales, median(abs(earlier_sales - expected_sales)) AS spread
    FROM pairs JOIN expected USING (order_date)
    GROUP BY order_date, total_sales, expected_sales
)
SELECT order_date, total_sales, expected_sales, spread
FROM spreads
WHERE abs(total_sales - expected_sales) > 5 * spread
