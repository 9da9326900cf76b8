-- Reference statement for the job of the same name (DuckDB).
WITH stage_returns AS (
  SELECT "return_date", "order_id", "sku", "asin", "marketplaceName", "license_plate_number", "quantity", "disposition", "reason", "customer_comments", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key FROM (
    SELECT shard, "return_date", "order_id", "sku", "asin", "marketplaceName", "license_plate_number", "quantity", "disposition", "reason", "customer_comments", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM return_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "order_id", "sku", "license_plate_number" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "return_date" DESC NULLS LAST, "asin" DESC NULLS LAST, "marketplaceName" DESC NULLS LAST, "quantity" DESC NULLS LAST, "disposition" DESC NULLS LAST, "reason" DESC NULLS LAST, "customer_comments" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
product_returns_daily AS (
  SELECT CAST(timezone('UTC', return_date) AS DATE) AS report_date, client_name,
    CASE marketplaceName WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'MX' THEN 'Mexico' ELSE marketplaceName END AS country_name,
    asin, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS ReturnedUnits FROM stage_returns GROUP BY ALL
)
SELECT * FROM product_returns_daily
