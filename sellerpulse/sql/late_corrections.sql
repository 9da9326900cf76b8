-- Reference statement for the job of the same name (DuckDB).
WITH late_corrections AS (
  SELECT 'sp_campaign_report' AS source_table, client_name, CASE WHEN bd IS NULL THEN 'unknown' WHEN lag <= 3 THEN '0-3' WHEN lag <= 30 THEN '4-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket, count(*) AS deliveries, count(DISTINCT bd) AS business_days FROM (SELECT split_part(shard, '_', 1) AS client_name, reportDate AS bd, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) - reportDate AS lag FROM sp_campaign_report) GROUP BY ALL UNION ALL SELECT 'sb_campaign_report' AS source_table, client_name, CASE WHEN bd IS NULL THEN 'unknown' WHEN lag <= 3 THEN '0-3' WHEN lag <= 30 THEN '4-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket, count(*) AS deliveries, count(DISTINCT bd) AS business_days FROM (SELECT split_part(shard, '_', 1) AS client_name, CASE WHEN regexp_matches(reportDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(reportDate, '%Y-%m-%d') AS DATE) WHEN regexp_matches(reportDate, '^[0-9]{8}$') THEN CAST(try_strptime(reportDate, '%Y%m%d') AS DATE) END AS bd, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) - CASE WHEN regexp_matches(reportDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(reportDate, '%Y-%m-%d') AS DATE) WHEN regexp_matches(reportDate, '^[0-9]{8}$') THEN CAST(try_strptime(reportDate, '%Y%m%d') AS DATE) END AS lag FROM sb_campaign_report) GROUP BY ALL UNION ALL SELECT 'sbv_campaign_report' AS source_table, client_name, CASE WHEN bd IS NULL THEN 'unknown' WHEN lag <= 3 THEN '0-3' WHEN lag <= 30 THEN '4-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket, count(*) AS deliveries, count(DISTINCT bd) AS business_days FROM (SELECT split_part(shard, '_', 1) AS client_name, reportDate AS bd, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) - reportDate AS lag FROM sbv_campaign_report) GROUP BY ALL UNION ALL SELECT 'sd_campaign_report' AS source_table, client_name, CASE WHEN bd IS NULL THEN 'unknown' WHEN lag <= 3 THEN '0-3' WHEN lag <= 30 THEN '4-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket, count(*) AS deliveries, count(DISTINCT bd) AS business_days FROM (SELECT split_part(shard, '_', 1) AS client_name, CASE WHEN regexp_matches(reportDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(reportDate, '%Y-%m-%d') AS DATE) WHEN regexp_matches(reportDate, '^[0-9]{8}$') THEN CAST(try_strptime(reportDate, '%Y%m%d') AS DATE) END AS bd, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) - CASE WHEN regexp_matches(reportDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(reportDate, '%Y-%m-%d') AS DATE) WHEN regexp_matches(reportDate, '^[0-9]{8}$') THEN CAST(try_strptime(reportDate, '%Y%m%d') AS DATE) END AS lag FROM sd_campaign_report) GROUP BY ALL UNION ALL SELECT 'traffic_report' AS source_table, client_name, CASE WHEN bd IS NULL THEN 'unknown' WHEN lag <= 3 THEN '0-3' WHEN lag <= 30 THEN '4-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket, count(*) AS deliveries, count(DISTINCT bd) AS business_days FROM (SELECT split_part(shard, '_', 1) AS client_name, date AS bd, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) - date AS lag FROM traffic_report) GROUP BY ALL
)
SELECT * FROM late_corrections
