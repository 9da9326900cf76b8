-- Reference statement for the job of the same name (DuckDB).
WITH stage_traffic AS (
  SELECT "date", "marketplaceName", "parentAsin", "childAsin", "title", "sessions", "pageViews", "unitsOrdered", "unitsOrderedB2B", "totalOrderItems", "totalOrderItemsB2B", "sessionPercentage", "pageViewsPercentage", "buyBoxPercentage", "unitSessionPercentage", "unitSessionPercentageB2B", "orderedProductSales_amount", "orderedProductSalesB2B_amount", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key FROM (
    SELECT shard, "date", "marketplaceName", "parentAsin", "childAsin", "title", "sessions", "pageViews", "unitsOrdered", "unitsOrderedB2B", "totalOrderItems", "totalOrderItemsB2B", "sessionPercentage", "pageViewsPercentage", "buyBoxPercentage", "unitSessionPercentage", "unitSessionPercentageB2B", "orderedProductSales_amount", "orderedProductSalesB2B_amount", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM traffic_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "marketplaceName", "date", "parentAsin", "childAsin" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "title" DESC NULLS LAST, "sessions" DESC NULLS LAST, "pageViews" DESC NULLS LAST, "unitsOrdered" DESC NULLS LAST, "unitsOrderedB2B" DESC NULLS LAST, "totalOrderItems" DESC NULLS LAST, "totalOrderItemsB2B" DESC NULLS LAST, "sessionPercentage" DESC NULLS LAST, "pageViewsPercentage" DESC NULLS LAST, "buyBoxPercentage" DESC NULLS LAST, "unitSessionPercentage" DESC NULLS LAST, "unitSessionPercentageB2B" DESC NULLS LAST, "orderedProductSales_amount" DESC NULLS LAST, "orderedProductSalesB2B_amount" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
traffic_fact AS (
  SELECT client_name, marketplaceName AS marketplace_name,
    CASE marketplaceName WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'MX' THEN 'Mexico' ELSE marketplaceName END AS country_name,
    date AS report_date, parentAsin AS parent_asin, childAsin AS asin, sessions, pageViews AS page_views, unitsOrdered AS units_ordered,
    unitsOrderedB2B AS units_ordered_b2b, totalOrderItems AS total_order_items, totalOrderItemsB2B AS total_order_items_b2b,
    CASE WHEN regexp_matches(trim(replace(replace(sessionPercentage, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN CAST(trim(replace(replace(sessionPercentage, '%', ''), ',', '')) AS DOUBLE) / 100 END AS session_pct, CASE WHEN regexp_matches(trim(replace(replace(pageViewsPercentage, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN CAST(trim(replace(replace(pageViewsPercentage, '%', ''), ',', '')) AS DOUBLE) / 100 END AS page_views_pct, CASE WHEN regexp_matches(trim(replace(replace(buyBoxPercentage, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN CAST(trim(replace(replace(buyBoxPercentage, '%', ''), ',', '')) AS DOUBLE) / 100 END AS buy_box_pct,
    CASE WHEN regexp_matches(trim(replace(replace(unitSessionPercentage, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN CAST(trim(replace(replace(unitSessionPercentage, '%', ''), ',', '')) AS DOUBLE) / 100 END AS unit_session_pct, CASE WHEN regexp_matches(trim(replace(replace(unitSessionPercentageB2B, '%', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN CAST(trim(replace(replace(unitSessionPercentageB2B, '%', ''), ',', '')) AS DOUBLE) / 100 END AS unit_session_pct_b2b,
    CASE WHEN regexp_matches(trim(replace(replace(orderedProductSales_amount, '$', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN CAST(trim(replace(replace(orderedProductSales_amount, '$', ''), ',', '')) AS DOUBLE) END AS ordered_sales, CASE WHEN regexp_matches(trim(replace(replace(orderedProductSalesB2B_amount, '$', ''), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN CAST(trim(replace(replace(orderedProductSalesB2B_amount, '$', ''), ',', '')) AS DOUBLE) END AS ordered_sales_b2b, part_key
  FROM stage_traffic
),
account_sessions_daily AS (
  SELECT report_date, client_name, country_name, CAST(coalesce(sum(sessions), 0) AS BIGINT) AS Clicks FROM traffic_fact GROUP BY ALL
)
SELECT * FROM account_sessions_daily
