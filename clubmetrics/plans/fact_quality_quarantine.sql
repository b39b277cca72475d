-- Sale lines failing a load check, each with the first check it fails, in the checks' order.
WITH checked AS (
    SELECT f.*,
           CASE WHEN f.dim_customer_key IS NULL THEN 'null_customer_key'
                WHEN f.dim_customer_key <> -1
                     AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.dim_customer_key = f.dim_customer_key)
                     THEN 'orphan_customer_key'
                WHEN f.dim_date_key IS NULL
                     OR NOT EXISTS (SELECT 1 FROM dim_date d
                                    WHERE d.dim_date_key = f.dim_date_key AND d.full_date IS NOT NULL)
                     THEN 'unknown_date'
                WHEN f.dim_product_key <> -1
                     AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.dim_product_key = f.dim_product_key)
                     THEN 'orphan_product_key'
                WHEN f.sale_transaction IS NULL THEN 'null_transaction'
                WHEN f.sale_amount_incl_gst IS NULL OR f.sale_amount_excl_gst IS NULL THEN 'null_amount'
                WHEN f.sale_qty IS NULL THEN 'null_qty'
           END AS reason
    FROM fact_sales_trans f
)
SELECT dim_date_key, dim_customer_key, dim_country_key, dim_location_key, dim_gift_voucher_key,
       sale_transaction, sale_amount_incl_gst, sale_amount_excl_gst, sale_qty, dim_product_key,
       etl_loaded_at, reason
FROM checked WHERE reason IS NOT NULL
