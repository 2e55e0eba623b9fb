-- The raw sales table, once.
SELECT * FROM crm_sales_details
