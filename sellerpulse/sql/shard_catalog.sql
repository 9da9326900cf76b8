-- Reference statement for the job of the same name (DuckDB).
WITH shard_catalog AS (
  SELECT 'sp_campaign_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM sp_campaign_report GROUP BY shard UNION ALL SELECT 'sb_campaign_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM sb_campaign_report GROUP BY shard UNION ALL SELECT 'sbv_campaign_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM sbv_campaign_report GROUP BY shard UNION ALL SELECT 'sd_campaign_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM sd_campaign_report GROUP BY shard UNION ALL SELECT 'sp_product_ad_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM sp_product_ad_report GROUP BY shard UNION ALL SELECT 'sd_product_ad_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM sd_product_ad_report GROUP BY shard UNION ALL SELECT 'order_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM order_report GROUP BY shard UNION ALL SELECT 'traffic_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM traffic_report GROUP BY shard UNION ALL SELECT 'inventory_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM inventory_report GROUP BY shard UNION ALL SELECT 'return_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM return_report GROUP BY shard UNION ALL SELECT 'catalog_report' AS source_table, shard, split_part(shard, '_', 1) AS client_name, CASE WHEN contains(shard, '_') THEN substr(shard, strpos(shard, '_') + 1) ELSE shard END AS report, contains(lower(shard), 'audit') AS is_audit, count(*) AS rows, min(load_ms) AS min_load_ms, max(load_ms) AS max_load_ms FROM catalog_report GROUP BY shard
)
SELECT * FROM shard_catalog
