-- Reference statement for the job of the same name (DuckDB).
WITH stage_inventory AS (
  SELECT "reportStartDate", "marketplaceName", "asin", "sku", "product_name", "afn_fulfillable_quantity", "load_ms", "load_batch_id", "load_user_id", client_name, date, country_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(date, '%Y-%m-%d'), ''), coalesce(CAST(sku AS VARCHAR), ''), coalesce(CAST(asin AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, "reportStartDate", "marketplaceName", "asin", "sku", "product_name", "afn_fulfillable_quantity", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name, CAST(timezone('America/Los_Angeles', reportStartDate) AS DATE) AS date, CASE marketplaceName WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'MX' THEN 'Mexico' ELSE marketplaceName END AS country_name FROM inventory_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "marketplaceName", "date", "sku", "asin" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "reportStartDate" DESC NULLS LAST, "product_name" DESC NULLS LAST, "afn_fulfillable_quantity" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
product_stock_daily AS (
  SELECT date AS report_date, client_name, country_name, asin, product_name,
    CAST(coalesce(sum(afn_fulfillable_quantity), 0) AS BIGINT) AS StockUnits FROM stage_inventory GROUP BY ALL
)
SELECT * FROM product_stock_daily
