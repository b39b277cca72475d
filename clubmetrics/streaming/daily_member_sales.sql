-- Member sales per sale day and sale country over every dated non-voucher line: lines, sales
-- (NULLs skipped, 0 for none) and distinct transactions with NULL counted as one.
SELECT d.full_date, co.sales_country,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(f.sale_amount_incl_gst), 0) AS DECIMAL(28, 4)) AS sum_sales_incl_gst,
       CAST(count(DISTINCT f.sale_transaction)
            + max(CASE WHEN f.sale_transaction IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sum_txns
FROM fact_sales_trans f
JOIN dim_date d ON f.dim_date_key = d.dim_date_key
LEFT JOIN dim_customer c ON f.dim_customer_key = c.dim_customer_key
LEFT JOIN dim_location l ON f.dim_location_key = l.dim_location_key
LEFT JOIN location_channel_map m ON l.location_code = m.location_code
LEFT JOIN dim_product p ON f.dim_product_key = p.dim_product_key
LEFT JOIN dim_country co ON f.dim_country_key = co.dim_country_key
WHERE f.dim_gift_voucher_key = -1
  AND d.full_date IS NOT NULL
  AND c.customer_type = 'Club Member'
GROUP BY d.full_date, co.sales_country
