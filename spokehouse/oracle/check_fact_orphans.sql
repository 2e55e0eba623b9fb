-- uses: fact_sales, dim_customers, dim_products
-- Fact lines that reach no customer or no product.
SELECT f.* FROM fact_sales f
WHERE f.customer_key IS NULL OR f.product_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
   OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
