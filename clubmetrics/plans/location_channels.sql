-- Sales channel and display location per location record, by exact location code.
SELECT l.dim_location_key, l.location_code, m.sales_channel, m.sales_location
FROM dim_location l LEFT JOIN location_channel_map m ON l.location_code = m.location_code
