-- Non-voucher sales with and without tax per month and sale country.
WITH l AS (
    SELECT d.cal_month_start, co.sales_country, f.sale_amount_incl_gst AS inc, f.sale_amount_excl_gst AS exc
    FROM fact_sales_trans f JOIN dim_date d ON f.dim_date_key = d.dim_date_key
    LEFT JOIN dim_country co ON f.dim_country_key = co.dim_country_key
    WHERE f.dim_gift_voucher_key = -1 AND d.full_date IS NOT NULL
)
SELECT cal_month_start, sales_country, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(inc) FILTER (WHERE inc IS NOT NULL AND exc IS NOT NULL), 0) AS DECIMAL(28, 4)) AS sales_incl_gst,
       CAST(coalesce(sum(exc) FILTER (WHERE inc IS NOT NULL AND exc IS NOT NULL), 0) AS DECIMAL(28, 4)) AS sales_excl_gst,
       CAST(coalesce(sum(inc) FILTER (WHERE inc IS NOT NULL AND exc IS NOT NULL), 0)
            - coalesce(sum(exc) FILTER (WHERE inc IS NOT NULL AND exc IS NOT NULL), 0) AS DECIMAL(29, 4)) AS gst
FROM l GROUP BY 1, 2
