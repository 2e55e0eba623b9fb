-- uses: cleansed_sales
WITH items AS (
    SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS ord, upper(rtrim(sls_prd_key, ' ')) AS product
    FROM cleansed_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), sold AS (SELECT product, count(*) AS orders FROM items GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together,
       any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT ord) FROM items)
           / CAST(any_value(sa.orders) * any_value(sb.orders) AS DOUBLE) AS lift
FROM items a JOIN items b ON a.ord = b.ord AND a.product < b.product
JOIN sold sa ON sa.product = a.product JOIN sold sb ON sb.product = b.product
GROUP BY a.product, b.product
