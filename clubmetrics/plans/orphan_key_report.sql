-- Fact lines whose key is not NULL, not -1 and matches no dimension row, per key column.
WITH f AS (SELECT * FROM fact_sales_trans),
c AS (SELECT 'dim_customer_key' AS key_column, dim_customer_key AS k, dim_customer_key NOT IN (SELECT dim_customer_key FROM dim_customer WHERE dim_customer_key IS NOT NULL) AS miss FROM f),
d AS (SELECT 'dim_date_key', dim_date_key, dim_date_key NOT IN (SELECT dim_date_key FROM dim_date WHERE dim_date_key IS NOT NULL) FROM f),
n AS (SELECT 'dim_country_key', dim_country_key, dim_country_key NOT IN (SELECT dim_country_key FROM dim_country WHERE dim_country_key IS NOT NULL) FROM f),
l AS (SELECT 'dim_location_key', dim_location_key, dim_location_key NOT IN (SELECT dim_location_key FROM dim_location WHERE dim_location_key IS NOT NULL) FROM f),
p AS (SELECT 'dim_product_key', dim_product_key, dim_product_key NOT IN (SELECT dim_product_key FROM dim_product WHERE dim_product_key IS NOT NULL) FROM f),
u AS (SELECT * FROM c UNION ALL SELECT * FROM d UNION ALL SELECT * FROM n UNION ALL SELECT * FROM l UNION ALL SELECT * FROM p)
SELECT key_column,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND k <> -1 AND miss) AS BIGINT) AS orphan_lines,
       CAST(count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k <> -1 AND miss) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_lines
FROM u GROUP BY key_column
