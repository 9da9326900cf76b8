-- Reference statement for the job of the same name (DuckDB).
WITH stage_traffic AS (
  SELECT "date", "marketplaceName", "parentAsin", "childAsin", "title", "sessions", "pageViews", "unitsOrdered", "unitsOrderedB2B", "totalOrderItems", "totalOrderItemsB2B", "sessionPercentage", "pageViewsPercentage", "buyBoxPercentage", "unitSessionPercentage", "unitSessionPercentageB2B", "orderedProductSales_amount", "orderedProductSalesB2B_amount", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key FROM (
    SELECT shard, "date", "marketplaceName", "parentAsin", "childAsin", "title", "sessions", "pageViews", "unitsOrdered", "unitsOrderedB2B", "totalOrderItems", "totalOrderItemsB2B", "sessionPercentage", "pageViewsPercentage", "buyBoxPercentage", "unitSessionPercentage", "unitSessionPercentageB2B", "orderedProductSales_amount", "orderedProductSalesB2B_amount", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM traffic_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "marketplaceName", "date", "parentAsin", "childAsin" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "title" DESC NULLS LAST, "sessions" DESC NULLS LAST, "pageViews" DESC NULLS LAST, "unitsOrdered" DESC NULLS LAST, "unitsOrderedB2B" DESC NULLS LAST, "totalOrderItems" DESC NULLS LAST, "totalOrderItemsB2B" DESC NULLS LAST, "sessionPercentage" DESC NULLS LAST, "pageViewsPercentage" DESC NULLS LAST, "buyBoxPercentage" DESC NULLS LAST, "unitSessionPercentage" DESC NULLS LAST, "unitSessionPercentageB2B" DESC NULLS LAST, "orderedProductSales_amount" DESC NULLS LAST, "orderedProductSalesB2B_amount" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
)
SELECT * FROM stage_traffic
