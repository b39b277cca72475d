-- Each required column of the star tables with its declared Spark type, the type the table has
-- (DuckDB's type name mapped to Spark's) and a status: missing, type_mismatch or ok.
WITH required(table_name, column_name, expected_type) AS (
    VALUES
    ('fact_sales_trans', 'dim_date_key', 'int'),
    ('fact_sales_trans', 'dim_customer_key', 'bigint'),
    ('fact_sales_trans', 'dim_country_key', 'bigint'),
    ('fact_sales_trans', 'dim_location_key', 'bigint'),
    ('fact_sales_trans', 'dim_gift_voucher_key', 'bigint'),
    ('fact_sales_trans', 'sale_transaction', 'string'),
    ('fact_sales_trans', 'sale_amount_incl_gst', 'decimal(18,4)'),
    ('fact_sales_trans', 'sale_amount_excl_gst', 'decimal(18,4)'),
    ('fact_sales_trans', 'sale_qty', 'int'),
    ('fact_sales_trans', 'dim_product_key', 'bigint'),
    ('dim_customer', 'dim_customer_key', 'bigint'),
    ('dim_customer', 'customer_number', 'string'),
    ('dim_customer', 'customer_type', 'string'),
    ('dim_customer', 'contact_by_email', 'boolean'),
    ('dim_customer', 'date_of_birth', 'date'),
    ('dim_customer', 'date_joined', 'date'),
    ('dim_customer', 'country', 'string'),
    ('dim_customer', 'state_province', 'string'),
    ('dim_customer', 'city_town', 'string'),
    ('dim_date', 'dim_date_key', 'int'),
    ('dim_date', 'full_date', 'date'),
    ('dim_date', 'cal_month_start', 'date'),
    ('dim_date', 'fin_year', 'int'),
    ('dim_date', 'acc_week_of_year', 'int'),
    ('dim_date', 'week_start', 'date'),
    ('dim_location', 'dim_location_key', 'bigint'),
    ('dim_location', 'location_code', 'string'),
    ('dim_product', 'dim_product_key', 'bigint'),
    ('dim_product', 'product_group', 'string'),
    ('dim_product', 'item_group', 'string'),
    ('dim_country', 'dim_country_key', 'bigint'),
    ('dim_country', 'sales_country', 'string'),
    ('location_channel_map', 'location_code', 'string'),
    ('location_channel_map', 'sales_channel', 'string'),
    ('location_channel_map', 'sales_location', 'string')
),
found AS (
    SELECT table_name, column_name,
           CASE lower(data_type)
               WHEN 'integer' THEN 'int'
               WHEN 'varchar' THEN 'string'
               WHEN 'timestamp' THEN 'timestamp_ntz'
               WHEN 'timestamp with time zone' THEN 'timestamp'
               ELSE replace(lower(data_type), ' ', '') END AS found_type
    FROM information_schema.columns
)
SELECT r.table_name, r.column_name, r.expected_type, f.found_type,
       CASE WHEN f.found_type IS NULL THEN 'missing'
            WHEN f.found_type <> r.expected_type THEN 'type_mismatch'
            ELSE 'ok' END AS status
FROM required r
LEFT JOIN found f ON f.table_name = r.table_name AND f.column_name = r.column_name
