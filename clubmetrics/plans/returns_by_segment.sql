-- Returned and gross member sales per monthly segment for January 2022.
WITH lines AS (
    SELECT d.cal_month_start AS period_start, co.sales_country,
           CASE WHEN c.date_joined < DATE '2022-01-01' THEN 'Existing Members' ELSE 'New Members' END AS member_status,
           CAST(date_part('year', age(CAST(c.date_joined AS TIMESTAMP), CAST(c.date_of_birth AS TIMESTAMP))) AS INTEGER) AS a,
           f.sale_amount_incl_gst AS amt
    FROM fact_sales_trans f
    JOIN dim_date d ON f.dim_date_key = d.dim_date_key
    LEFT JOIN dim_customer c ON f.dim_customer_key = c.dim_customer_key
    LEFT JOIN dim_location l ON f.dim_location_key = l.dim_location_key
    LEFT JOIN location_channel_map m ON l.location_code = m.location_code
    LEFT JOIN dim_product p ON f.dim_product_key = p.dim_product_key
    LEFT JOIN dim_country co ON f.dim_country_key = co.dim_country_key
    WHERE f.dim_gift_voucher_key = -1 AND d.full_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'
      AND c.customer_type = 'Club Member'
), seg AS (
    SELECT period_start, sales_country, member_status,
           CASE WHEN a IS NULL THEN '' WHEN a < 17 THEN '0-17' WHEN a < 25 THEN '18-24' WHEN a < 35 THEN '25-34'
                WHEN a < 40 THEN '35-39' WHEN a < 55 THEN '40-54' WHEN a < 65 THEN '55-64' ELSE '65+' END AS age_bracket,
           CAST(count(*) FILTER (WHERE amt < 0) AS BIGINT) AS return_lines,
           CAST(coalesce(sum(amt) FILTER (WHERE amt < 0), 0) AS DECIMAL(28, 4)) AS returned_incl_gst,
           CAST(coalesce(sum(amt) FILTER (WHERE amt > 0), 0) AS DECIMAL(28, 4)) AS gross_sales_incl_gst
    FROM lines GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN gross_sales_incl_gst = 0 THEN NULL ELSE CAST(-returned_incl_gst AS DOUBLE) / CAST(gross_sales_incl_gst AS DOUBLE) END AS return_rate
FROM seg
