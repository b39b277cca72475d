-- Star join of non-voucher sale lines dated 2022-01-01..2022-01-31 with customer, calendar,
-- location channel, product and sale-country attributes; repeated dimension keys multiply lines.
SELECT d.full_date, d.cal_month_start, d.fin_year, d.acc_week_of_year, d.week_start,
       co.sales_country, m.sales_channel, m.sales_location,
       f.dim_customer_key, c.customer_number, c.customer_type, f.sale_transaction,
       f.sale_amount_incl_gst, f.sale_amount_excl_gst, f.sale_qty, f.dim_product_key,
       f.dim_gift_voucher_key, c.date_of_birth, c.date_joined, p.product_group, p.item_group
FROM fact_sales_trans f
JOIN dim_date d ON f.dim_date_key = d.dim_date_key
LEFT JOIN dim_customer c ON f.dim_customer_key = c.dim_customer_key
LEFT JOIN dim_location l ON f.dim_location_key = l.dim_location_key
LEFT JOIN location_channel_map m ON l.location_code = m.location_code
LEFT JOIN dim_product p ON f.dim_product_key = p.dim_product_key
LEFT JOIN dim_country co ON f.dim_country_key = co.dim_country_key
WHERE f.dim_gift_voucher_key = -1
  AND d.full_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'
