-- Monthly member KPIs for January 2022: Club Member non-voucher lines dated 2022-01-01..31,
-- segmented by month, sale country, member status and age bracket at sign-up. Distinct counts
-- count NULL as one value; penetration counts the NULL of a CASE without default once.
WITH loc AS (
    SELECT l.dim_location_key, m.sales_channel, m.sales_location
    FROM dim_location l LEFT JOIN location_channel_map m ON l.location_code = m.location_code
),
joined AS (
    SELECT d.cal_month_start, co.sales_country, c.customer_number, c.customer_type,
           c.date_joined, c.date_of_birth, f.sale_transaction, f.sale_amount_incl_gst, f.sale_qty,
           p.product_group,
           CAST(date_part('year', age(CAST(c.date_joined AS TIMESTAMP), CAST(c.date_of_birth AS TIMESTAMP))) AS INTEGER) AS member_age
    FROM fact_sales_trans f
    JOIN dim_date d ON f.dim_date_key = d.dim_date_key
    LEFT JOIN dim_customer c ON f.dim_customer_key = c.dim_customer_key
    LEFT JOIN loc ON f.dim_location_key = loc.dim_location_key
    LEFT JOIN dim_product p ON f.dim_product_key = p.dim_product_key
    LEFT JOIN dim_country co ON f.dim_country_key = co.dim_country_key
    WHERE f.dim_gift_voucher_key = -1
      AND d.full_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'
      AND c.customer_type = 'Club Member'
),
lines AS (
    SELECT cal_month_start AS period_start, sales_country,
           CASE WHEN date_joined < DATE '2022-01-01' THEN 'Existing Members' ELSE 'New Members' END AS member_status,
           CASE WHEN member_age IS NULL THEN ''
                WHEN member_age < 17 THEN '0-17'
                WHEN member_age < 25 THEN '18-24'
                WHEN member_age < 35 THEN '25-34'
                WHEN member_age < 40 THEN '35-39'
                WHEN member_age < 55 THEN '40-54'
                WHEN member_age < 65 THEN '55-64'
                ELSE '65+' END AS age_bracket,
           customer_number, sale_transaction, sale_amount_incl_gst, sale_qty,
           CASE WHEN product_group IN ('Rainwear', 'Insulation', 'Fleece') THEN 'Jackets & Vests'
                WHEN product_group IN ('Footwear') THEN 'Footwear'
                WHEN product_group IN ('Active', 'Knits', 'Wovens', 'Baselayer', 'Socks', 'Clothing Accessories', 'Merino') THEN 'Outdoor Clothing'
                WHEN product_group IN ('Active Accessories', 'Camp & Picnic Accessories', 'Sleeping Bags & Mats', 'Travel Accessories', 'Tents', 'Lighting & Solar Power') THEN 'Activity Specific Gear'
                WHEN product_group IN ('Packs & Bags', 'Pack Accessories') THEN 'Bags'
                ELSE 'Others' END AS mkt_prod_category
    FROM joined
),
spend AS (
    SELECT period_start, sales_country, member_status, age_bracket,
           CAST(coalesce(sum(sale_amount_incl_gst), 0) AS DECIMAL(28, 4)) AS sum_sales_incl_gst,
           CAST(count(DISTINCT sale_transaction) + max(CASE WHEN sale_transaction IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sum_txns,
           CAST(count(DISTINCT customer_number) + max(CASE WHEN customer_number IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sum_shoppers,
           CAST(coalesce(sum(sale_qty), 0) AS BIGINT) AS sum_units_sold
    FROM lines GROUP BY 1, 2, 3, 4
),
shoppers AS (
    SELECT period_start, sales_country, member_status, age_bracket, customer_number,
           count(DISTINCT mkt_prod_category) AS ncat
    FROM lines GROUP BY 1, 2, 3, 4, 5
),
cat AS (
    SELECT period_start, sales_country, member_status, age_bracket,
           CAST(count(DISTINCT CASE WHEN ncat > 1 THEN customer_number END)
                + max(CASE WHEN (CASE WHEN ncat > 1 THEN customer_number END) IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS category_shopped_1plus
    FROM shoppers GROUP BY 1, 2, 3, 4
)
SELECT s.period_start, s.sales_country, s.member_status, s.age_bracket,
       s.sum_sales_incl_gst, s.sum_txns, s.sum_shoppers, s.sum_units_sold,
       CAST(s.sum_sales_incl_gst AS DOUBLE) / s.sum_txns AS mean_txn_sale_amount,
       CAST(s.sum_sales_incl_gst AS DOUBLE) / s.sum_shoppers AS mean_member_rev,
       CAST(s.sum_txns AS DOUBLE) / s.sum_shoppers AS mean_visit_freq,
       CAST(s.sum_units_sold AS DOUBLE) / s.sum_txns AS mean_basket_size,
       c.category_shopped_1plus,
       CAST(c.category_shopped_1plus AS DOUBLE) / s.sum_shoppers AS pct_category_shopped_1plus
FROM spend s
LEFT JOIN cat c
  ON s.period_start = c.period_start
 AND s.sales_country IS NOT DISTINCT FROM c.sales_country
 AND s.member_status = c.member_status
 AND s.age_bracket = c.age_bracket
