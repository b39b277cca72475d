-- New members per join fiscal year (starting 1 August, named for the year it ends in), country and
-- age bracket at sign-up.
WITH aged AS (
    SELECT *,
           CAST(date_part('year', age(CAST(date_joined AS TIMESTAMP), CAST(date_of_birth AS TIMESTAMP))) AS INTEGER) AS member_age
    FROM dim_customer
    WHERE country IN ('Australia', 'New Zealand', 'United Kingdom', 'United States')
      AND date_joined BETWEEN DATE '2020-01-01' AND DATE '2022-01-31'
)
SELECT CAST(year(date_joined) + CASE WHEN month(date_joined) >= 8 THEN 1 ELSE 0 END AS INTEGER) AS join_fin_year,
       country,
       CASE WHEN member_age IS NULL THEN ''
            WHEN member_age < 17 THEN '0-17'
            WHEN member_age < 25 THEN '18-24'
            WHEN member_age < 35 THEN '25-34'
            WHEN member_age < 40 THEN '35-39'
            WHEN member_age < 55 THEN '40-54'
            WHEN member_age < 65 THEN '55-64'
            ELSE '65+' END AS age_bracket,
       CAST(count(*) AS BIGINT) AS n
FROM aged
GROUP BY 1, 2, 3
