-- The stored KPI history, every row as stored, in the monthly KPI column order.
SELECT period_start, sales_country, member_status, age_bracket, sum_sales_incl_gst, sum_txns,
       sum_shoppers, sum_units_sold, mean_txn_sale_amount, mean_member_rev, mean_visit_freq,
       mean_basket_size, category_shopped_1plus, pct_category_shopped_1plus
FROM kpi_history_store
