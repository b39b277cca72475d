-- New members (joined 2020-01-01..2022-01-31 in the four reporting countries) per join month,
-- country and state or province; NULL states form a group of their own.
SELECT CAST(date_trunc('month', date_joined) AS DATE) AS period_start, country, state_province,
       CAST(count(*) AS BIGINT) AS n
FROM dim_customer
WHERE country IN ('Australia', 'New Zealand', 'United Kingdom', 'United States')
  AND date_joined BETWEEN DATE '2020-01-01' AND DATE '2022-01-31'
GROUP BY 1, 2, 3
