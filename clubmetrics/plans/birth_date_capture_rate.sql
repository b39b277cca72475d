-- Share of new members (2020-01-01..2022-01-31, four countries) with a birth date, per join month and country.
SELECT CAST(date_trunc('month', date_joined) AS DATE) AS period_start, country,
       CAST(count(*) AS BIGINT) AS members, CAST(count(date_of_birth) AS BIGINT) AS with_birth_date,
       CAST(count(date_of_birth) AS DOUBLE) / count(*) AS capture_rate
FROM dim_customer
WHERE country IN ('Australia', 'New Zealand', 'United Kingdom', 'United States')
  AND date_joined BETWEEN DATE '2020-01-01' AND DATE '2022-01-31'
GROUP BY 1, 2
