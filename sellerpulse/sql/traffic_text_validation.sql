-- Reference statement for the job of the same name (DuckDB).
WITH traffic_text_validation AS (
  SELECT * FROM (SELECT shard, date, marketplaceName, childAsin, load_ms, load_batch_id, 'sessionPercentage' AS column_name, sessionPercentage AS bad_value, CASE WHEN sessionPercentage IS NULL THEN NULL WHEN NOT regexp_matches(trim(replace(replace(sessionPercentage, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'unparseable' END AS reason FROM traffic_report WHERE NOT contains(lower(shard), 'audit') UNION ALL SELECT shard, date, marketplaceName, childAsin, load_ms, load_batch_id, 'pageViewsPercentage' AS column_name, pageViewsPercentage AS bad_value, CASE WHEN pageViewsPercentage IS NULL THEN NULL WHEN NOT regexp_matches(trim(replace(replace(pageViewsPercentage, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'unparseable' END AS reason FROM traffic_report WHERE NOT contains(lower(shard), 'audit') UNION ALL SELECT shard, date, marketplaceName, childAsin, load_ms, load_batch_id, 'buyBoxPercentage' AS column_name, buyBoxPercentage AS bad_value, CASE WHEN buyBoxPercentage IS NULL THEN NULL WHEN NOT regexp_matches(trim(replace(replace(buyBoxPercentage, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'unparseable' WHEN CAST(trim(replace(replace(buyBoxPercentage, '%', ''), ',', '')) AS DOUBLE) > 100 THEN 'above_100' END AS reason FROM traffic_report WHERE NOT contains(lower(shard), 'audit') UNION ALL SELECT shard, date, marketplaceName, childAsin, load_ms, load_batch_id, 'unitSessionPercentage' AS column_name, unitSessionPercentage AS bad_value, CASE WHEN unitSessionPercentage IS NULL THEN NULL WHEN NOT regexp_matches(trim(replace(replace(unitSessionPercentage, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'unparseable' END AS reason FROM traffic_report WHERE NOT contains(lower(shard), 'audit') UNION ALL SELECT shard, date, marketplaceName, childAsin, load_ms, load_batch_id, 'unitSessionPercentageB2B' AS column_name, unitSessionPercentageB2B AS bad_value, CASE WHEN unitSessionPercentageB2B IS NULL THEN NULL WHEN NOT regexp_matches(trim(replace(replace(unitSessionPercentageB2B, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'unparseable' END AS reason FROM traffic_report WHERE NOT contains(lower(shard), 'audit') UNION ALL SELECT shard, date, marketplaceName, childAsin, load_ms, load_batch_id, 'orderedProductSales_amount' AS column_name, orderedProductSales_amount AS bad_value, CASE WHEN orderedProductSales_amount IS NULL THEN NULL WHEN NOT regexp_matches(trim(replace(replace(orderedProductSales_amount, '$', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'unparseable' END AS reason FROM traffic_report WHERE NOT contains(lower(shard), 'audit') UNION ALL SELECT shard, date, marketplaceName, childAsin, load_ms, load_batch_id, 'orderedProductSalesB2B_amount' AS column_name, orderedProductSalesB2B_amount AS bad_value, CASE WHEN orderedProductSalesB2B_amount IS NULL THEN NULL WHEN NOT regexp_matches(trim(replace(replace(orderedProductSalesB2B_amount, '$', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'unparseable' END AS reason FROM traffic_report WHERE NOT contains(lower(shard), 'audit')) WHERE reason IS NOT NULL
)
SELECT * FROM traffic_text_validation
