-- The text lines of the acquisition report's CSV file: a header, then one line per report row in
-- ascending key order. NULL is written NA, '' as an empty field; a field holding a comma, a
-- double quote or a line break is quoted with inner quotes doubled.
WITH aged AS (
    SELECT *,
           CAST(date_part('year', age(CAST(date_joined AS TIMESTAMP), CAST(date_of_birth AS TIMESTAMP))) AS INTEGER) AS member_age
    FROM dim_customer
    WHERE country IN ('Australia', 'New Zealand', 'United Kingdom', 'United States')
      AND date_joined BETWEEN DATE '2020-01-01' AND DATE '2022-01-31'
),
report AS (
    SELECT CAST(date_trunc('month', date_joined) AS DATE) AS period_start,
           CAST(year(date_joined) + CASE WHEN month(date_joined) >= 8 THEN 1 ELSE 0 END AS INTEGER) AS join_fin_year,
           country,
           CASE WHEN member_age IS NULL THEN ''
                WHEN member_age < 17 THEN '0-17'
                WHEN member_age < 25 THEN '18-24'
                WHEN member_age < 35 THEN '25-34'
                WHEN member_age < 40 THEN '35-39'
                WHEN member_age < 55 THEN '40-54'
                WHEN member_age < 65 THEN '55-64'
                ELSE '65+' END AS age_bracket,
           count(*) AS n
    FROM aged
    GROUP BY 1, 2, 3, 4
),
fields AS (
    SELECT period_start, join_fin_year, country, age_bracket,
           [coalesce(strftime(period_start, '%Y-%m-%d'), 'NA'),
            coalesce(CAST(join_fin_year AS VARCHAR), 'NA'),
            country, age_bracket,
            coalesce(CAST(n AS VARCHAR), 'NA')] AS raw_fields
    FROM report
),
lines AS (
    SELECT row_number() OVER (ORDER BY period_start, join_fin_year, country, age_bracket) + 1 AS line_no,
           array_to_string(list_transform(raw_fields, lambda v:
               CASE WHEN v IS NULL THEN 'NA'
                    WHEN v LIKE '%,%' OR v LIKE '%"%' OR v LIKE '%' || chr(10) || '%' OR v LIKE '%' || chr(13) || '%'
                         THEN '"' || replace(v, '"', '""') || '"'
                    ELSE v END), ',') AS line
    FROM fields
)
SELECT CAST(1 AS BIGINT) AS line_no, 'period_start,join_fin_year,country,age_bracket,n' AS line
UNION ALL
SELECT CAST(line_no AS BIGINT), line FROM lines
