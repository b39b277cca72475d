-- Problems in the stored KPI history before the January 2022 refresh, one row per check.
WITH q AS (
    SELECT *,
           CAST(sum_sales_incl_gst AS DOUBLE) / NULLIF(CAST(sum_txns AS DOUBLE), 0) AS q_txn,
           CAST(sum_sales_incl_gst AS DOUBLE) / NULLIF(CAST(sum_shoppers AS DOUBLE), 0) AS q_rev,
           CAST(sum_txns AS DOUBLE) / NULLIF(CAST(sum_shoppers AS DOUBLE), 0) AS q_freq,
           CAST(sum_units_sold AS DOUBLE) / NULLIF(CAST(sum_txns AS DOUBLE), 0) AS q_basket,
           CAST(category_shopped_1plus AS DOUBLE) / NULLIF(CAST(sum_shoppers AS DOUBLE), 0) AS q_pct
    FROM kpi_history_store
),
flagged AS (
    SELECT *,
           (CASE WHEN mean_txn_sale_amount IS NULL OR q_txn IS NULL THEN (mean_txn_sale_amount IS NULL) <> (q_txn IS NULL)
                 ELSE abs(mean_txn_sale_amount - q_txn) / greatest(abs(q_txn), 1e-300) > 1e-9 END)
        OR (CASE WHEN mean_member_rev IS NULL OR q_rev IS NULL THEN (mean_member_rev IS NULL) <> (q_rev IS NULL)
                 ELSE abs(mean_member_rev - q_rev) / greatest(abs(q_rev), 1e-300) > 1e-9 END)
        OR (CASE WHEN mean_visit_freq IS NULL OR q_freq IS NULL THEN (mean_visit_freq IS NULL) <> (q_freq IS NULL)
                 ELSE abs(mean_visit_freq - q_freq) / greatest(abs(q_freq), 1e-300) > 1e-9 END)
        OR (CASE WHEN mean_basket_size IS NULL OR q_basket IS NULL THEN (mean_basket_size IS NULL) <> (q_basket IS NULL)
                 ELSE abs(mean_basket_size - q_basket) / greatest(abs(q_basket), 1e-300) > 1e-9 END)
        OR (CASE WHEN pct_category_shopped_1plus IS NULL OR q_pct IS NULL THEN (pct_category_shopped_1plus IS NULL) <> (q_pct IS NULL)
                 ELSE abs(pct_category_shopped_1plus - q_pct) / greatest(abs(q_pct), 1e-300) > 1e-9 END)
           AS ratio_bad
    FROM q
)
SELECT 'null_period_start' AS check_name, CAST(count(*) FILTER (WHERE period_start IS NULL) AS BIGINT) AS rows FROM flagged
UNION ALL
SELECT 'at_or_after_refresh_month', count(*) FILTER (WHERE period_start >= DATE '2022-01-01') FROM flagged
UNION ALL
SELECT 'ratio_mismatch', count(*) FILTER (WHERE ratio_bad) FROM flagged
UNION ALL
SELECT 'penetration_out_of_range', count(*) FILTER (WHERE pct_category_shopped_1plus < 0 OR pct_category_shopped_1plus > 1) FROM flagged
UNION ALL
SELECT 'repeated_segment', count(*) FROM (
    SELECT 1 FROM kpi_history_store
    GROUP BY period_start, sales_country, member_status, age_bracket HAVING count(*) > 1
)
