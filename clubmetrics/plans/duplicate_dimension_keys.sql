-- Dimension keys held by two or more rows, with the number of distinct whole rows among them
-- (SELECT DISTINCT compares NULLs as equal).
WITH keyed AS (
    SELECT 'dim_customer' AS table_name, CAST(dim_customer_key AS BIGINT) AS key_value, count(*) AS row_count FROM dim_customer GROUP BY 2
    UNION ALL SELECT 'dim_date', CAST(dim_date_key AS BIGINT), count(*) FROM dim_date GROUP BY 2
    UNION ALL SELECT 'dim_location', CAST(dim_location_key AS BIGINT), count(*) FROM dim_location GROUP BY 2
    UNION ALL SELECT 'dim_product', CAST(dim_product_key AS BIGINT), count(*) FROM dim_product GROUP BY 2
    UNION ALL SELECT 'dim_country', CAST(dim_country_key AS BIGINT), count(*) FROM dim_country GROUP BY 2
),
distinct_rows AS (
    SELECT 'dim_customer' AS table_name, CAST(dim_customer_key AS BIGINT) AS key_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM dim_customer) GROUP BY 2
    UNION ALL SELECT 'dim_date', CAST(dim_date_key AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM dim_date) GROUP BY 2
    UNION ALL SELECT 'dim_location', CAST(dim_location_key AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM dim_location) GROUP BY 2
    UNION ALL SELECT 'dim_product', CAST(dim_product_key AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM dim_product) GROUP BY 2
    UNION ALL SELECT 'dim_country', CAST(dim_country_key AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM dim_country) GROUP BY 2
)
SELECT k.table_name, k.key_value, CAST(k.row_count AS BIGINT) AS row_count,
       CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM keyed k JOIN distinct_rows d ON k.table_name = d.table_name AND k.key_value = d.key_value
WHERE k.row_count >= 2
