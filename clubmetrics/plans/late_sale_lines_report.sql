-- Per sale month: lines, lines loaded on or after the first day of the next month, their value.
WITH l AS (
    SELECT d.cal_month_start AS sale_month, f.sale_amount_incl_gst AS amt,
           f.etl_loaded_at >= CAST(d.cal_month_start + INTERVAL 1 MONTH AS TIMESTAMP) AS late
    FROM fact_sales_trans f JOIN dim_date d ON f.dim_date_key = d.dim_date_key
    WHERE d.full_date IS NOT NULL
)
SELECT sale_month, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(amt) FILTER (WHERE late), 0) AS DECIMAL(28, 4)) AS late_amount_incl_gst,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM l GROUP BY sale_month
