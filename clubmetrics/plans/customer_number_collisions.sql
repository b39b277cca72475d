-- Card numbers shared by two or more customer keys.
SELECT customer_number, CAST(count(DISTINCT dim_customer_key) AS BIGINT) AS key_count, CAST(count(*) AS BIGINT) AS row_count
FROM dim_customer WHERE customer_number IS NOT NULL
GROUP BY customer_number HAVING count(DISTINCT dim_customer_key) > 1
