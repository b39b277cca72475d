-- The incremental sale-line store after ingesting up to the 2022-03-01 00:00:00 watermark: every
-- line loaded before it, as often as it occurs in the source.
SELECT dim_date_key, dim_customer_key, dim_country_key, dim_location_key, dim_gift_voucher_key,
       sale_transaction, sale_amount_incl_gst, sale_amount_excl_gst, sale_qty, dim_product_key,
       etl_loaded_at
FROM fact_sales_trans
WHERE etl_loaded_at < TIMESTAMP '2022-03-01 00:00:00'
