-- Every customer record with its join month and join fiscal year (NULL when date_joined is NULL).
SELECT customer_number, customer_type, contact_by_email,
       CAST(date_trunc('month', date_joined) AS DATE) AS join_cal_month_start,
       CAST(year(date_joined) + CASE WHEN month(date_joined) >= 8 THEN 1 ELSE 0 END AS INTEGER) AS join_fin_year,
       country, state_province, city_town, date_of_birth, date_joined
FROM dim_customer
