-- Reference statement for the job of the same name (DuckDB).
WITH stage_sp_product_ads AS (
  SELECT "reportDate", "countryName", "campaignId", "campaignName", "impressions", "clicks", "cost", "asin", "adGroupId", "adId", "attributedSales7d", "attributedSales14d", "attributedConversions7d", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(CAST(client_name AS VARCHAR), ''), coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(asin AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''), coalesce(CAST(adGroupId AS VARCHAR), ''), coalesce(CAST(adId AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, "reportDate", "countryName", "campaignId", "campaignName", "impressions", "clicks", "cost", "asin", "adGroupId", "adId", "attributedSales7d", "attributedSales14d", "attributedConversions7d", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sp_product_ad_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "reportDate", "campaignId", "adGroupId", "asin", "adId" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "campaignName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "attributedSales7d" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedConversions7d" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
stage_sb_campaigns AS (
  SELECT "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "campaignBudgetType", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedOrdersNewToBrand14d", "attributedSalesNewToBrand14d", "attributedUnitsOrderedNewToBrand14d", "attributedOrdersNewToBrandPercentage14d", "attributedSalesNewToBrandPercentage14d", "attributedUnitsOrderedNewToBrandPercentage14d", "attributedOrderRateNewToBrand14d", "attributedDetailPageViewsClicks14d", "unitsSold14d", "dpv14d", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(client_name AS VARCHAR), ''), coalesce(CAST(countryName AS VARCHAR), ''), coalesce(CAST(accountId AS VARCHAR), ''), coalesce(CAST(campaignName AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, CASE WHEN regexp_matches("reportDate", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime("reportDate", '%Y-%m-%d') AS DATE) WHEN regexp_matches("reportDate", '^[0-9]{8}$') THEN CAST(try_strptime("reportDate", '%Y%m%d') AS DATE) END AS "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "campaignBudgetType", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedOrdersNewToBrand14d", "attributedSalesNewToBrand14d", "attributedUnitsOrderedNewToBrand14d", "attributedOrdersNewToBrandPercentage14d", "attributedSalesNewToBrandPercentage14d", "attributedUnitsOrderedNewToBrandPercentage14d", "attributedOrderRateNewToBrand14d", "attributedDetailPageViewsClicks14d", "unitsSold14d", "dpv14d", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sb_campaign_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "campaignId", "reportDate" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "profileId" DESC NULLS LAST, "accountId" DESC NULLS LAST, "accountName" DESC NULLS LAST, "campaignName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "campaignStatus" DESC NULLS LAST, "campaignBudget" DESC NULLS LAST, "campaignBudgetType" DESC NULLS LAST, "attributedConversions14d" DESC NULLS LAST, "attributedConversions14dSameSKU" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedSales14dSameSKU" DESC NULLS LAST, "attributedOrdersNewToBrand14d" DESC NULLS LAST, "attributedSalesNewToBrand14d" DESC NULLS LAST, "attributedUnitsOrderedNewToBrand14d" DESC NULLS LAST, "attributedOrdersNewToBrandPercentage14d" DESC NULLS LAST, "attributedSalesNewToBrandPercentage14d" DESC NULLS LAST, "attributedUnitsOrderedNewToBrandPercentage14d" DESC NULLS LAST, "attributedOrderRateNewToBrand14d" DESC NULLS LAST, "attributedDetailPageViewsClicks14d" DESC NULLS LAST, "unitsSold14d" DESC NULLS LAST, "dpv14d" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
stage_sbv_campaigns AS (
  SELECT "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "campaignBudgetType", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(client_name AS VARCHAR), ''), coalesce(CAST(countryName AS VARCHAR), ''), coalesce(CAST(profileId AS VARCHAR), ''), coalesce(CAST(accountId AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "campaignBudgetType", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sbv_campaign_report 
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "campaignId", "reportDate" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "profileId" DESC NULLS LAST, "accountId" DESC NULLS LAST, "accountName" DESC NULLS LAST, "campaignName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "campaignStatus" DESC NULLS LAST, "campaignBudget" DESC NULLS LAST, "campaignBudgetType" DESC NULLS LAST, "attributedConversions14d" DESC NULLS LAST, "attributedConversions14dSameSKU" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedSales14dSameSKU" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
stage_sd_product_ads AS (
  SELECT "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "asin", "adGroupId", "adId", "tactic", "currency", "adGroupName", "sku", "attributedConversions1d", "attributedConversions1dSameSKU", "attributedSales1d", "attributedSales1dSameSKU", "attributedUnitsOrdered1d", "attributedConversions7d", "attributedConversions7dSameSKU", "attributedSales7d", "attributedSales7dSameSKU", "attributedUnitsOrdered7d", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedUnitsOrdered14d", "attributedConversions30d", "attributedConversions30dSameSKU", "attributedSales30d", "attributedSales30dSameSKU", "attributedUnitsOrdered30d", "attributedOrdersNewToBrand14d", "attributedSalesNewToBrand14d", "attributedUnitsOrderedNewToBrand14d", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(client_name AS VARCHAR), ''), coalesce(CAST(countryName AS VARCHAR), ''), coalesce(CAST(accountId AS VARCHAR), ''), coalesce(CAST(profileId AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''), coalesce(CAST(adId AS VARCHAR), ''), coalesce(CAST(adGroupId AS VARCHAR), ''), coalesce(CAST(asin AS VARCHAR), ''), coalesce(CAST(sku AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, CASE WHEN regexp_matches("reportDate", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime("reportDate", '%Y-%m-%d') AS DATE) WHEN regexp_matches("reportDate", '^[0-9]{8}$') THEN CAST(try_strptime("reportDate", '%Y%m%d') AS DATE) END AS "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "asin", "adGroupId", "adId", "tactic", "currency", "adGroupName", "sku", "attributedConversions1d", "attributedConversions1dSameSKU", "attributedSales1d", "attributedSales1dSameSKU", "attributedUnitsOrdered1d", "attributedConversions7d", "attributedConversions7dSameSKU", "attributedSales7d", "attributedSales7dSameSKU", "attributedUnitsOrdered7d", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedUnitsOrdered14d", "attributedConversions30d", "attributedConversions30dSameSKU", "attributedSales30d", "attributedSales30dSameSKU", "attributedUnitsOrdered30d", "attributedOrdersNewToBrand14d", "attributedSalesNewToBrand14d", "attributedUnitsOrderedNewToBrand14d", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sd_product_ad_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "reportDate", "campaignId", "adGroupId", "adId", "asin", "sku" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "profileId" DESC NULLS LAST, "accountId" DESC NULLS LAST, "accountName" DESC NULLS LAST, "campaignName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "tactic" DESC NULLS LAST, "currency" DESC NULLS LAST, "adGroupName" DESC NULLS LAST, "attributedConversions1d" DESC NULLS LAST, "attributedConversions1dSameSKU" DESC NULLS LAST, "attributedSales1d" DESC NULLS LAST, "attributedSales1dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered1d" DESC NULLS LAST, "attributedConversions7d" DESC NULLS LAST, "attributedConversions7dSameSKU" DESC NULLS LAST, "attributedSales7d" DESC NULLS LAST, "attributedSales7dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered7d" DESC NULLS LAST, "attributedConversions14d" DESC NULLS LAST, "attributedConversions14dSameSKU" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedSales14dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered14d" DESC NULLS LAST, "attributedConversions30d" DESC NULLS LAST, "attributedConversions30dSameSKU" DESC NULLS LAST, "attributedSales30d" DESC NULLS LAST, "attributedSales30dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered30d" DESC NULLS LAST, "attributedOrdersNewToBrand14d" DESC NULLS LAST, "attributedSalesNewToBrand14d" DESC NULLS LAST, "attributedUnitsOrderedNewToBrand14d" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
product_ad_fact AS (
  SELECT report_date, client_name, country_name, asin, campaign_id, campaign_name, ad_type,
    CAST(sum(sales) AS DECIMAL(28,4)) AS sales, CAST(sum(spend) AS DECIMAL(28,4)) AS spend,
    CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
    md5(concat_ws('-', coalesce(strftime(report_date, '%Y-%m-%d'), ''), coalesce(CAST(client_name AS VARCHAR), ''), coalesce(CAST(country_name AS VARCHAR), ''), coalesce(CAST(ad_type AS VARCHAR), ''), coalesce(CAST(asin AS VARCHAR), ''))) AS row_key
  FROM (SELECT reportDate AS report_date, client_name, countryName AS country_name, asin AS asin, campaignId AS campaign_id, campaignName AS campaign_name, 'SponsoredProduct' AS ad_type, CAST(attributedSales7d AS DECIMAL(18,4)) AS sales, CAST(cost AS DECIMAL(18,4)) AS spend, CAST(attributedConversions7d AS BIGINT) AS orders, clicks, impressions FROM stage_sp_product_ads UNION ALL SELECT reportDate AS report_date, client_name, countryName AS country_name, 'NA' AS asin, campaignId AS campaign_id, campaignName AS campaign_name, 'SponsoredBrands' AS ad_type, CAST(round(attributedSales14d, 0) AS DECIMAL(18,4)) AS sales, CAST(cost AS DECIMAL(18,4)) AS spend, CAST(attributedConversions14d AS BIGINT) AS orders, clicks, impressions FROM stage_sb_campaigns UNION ALL SELECT reportDate AS report_date, client_name, countryName AS country_name, 'NA' AS asin, campaignId AS campaign_id, campaignName AS campaign_name, 'SponsoredBrands Video' AS ad_type, CAST(attributedSales14d AS DECIMAL(18,4)) AS sales, CAST(cost AS DECIMAL(18,4)) AS spend, CAST(attributedConversions14d AS BIGINT) AS orders, clicks, impressions FROM stage_sbv_campaigns UNION ALL SELECT reportDate AS report_date, client_name, countryName AS country_name, asin AS asin, campaignId AS campaign_id, campaignName AS campaign_name, 'SponsoredDisplay' AS ad_type, CAST(attributedSales14d AS DECIMAL(18,4)) AS sales, CAST(cost AS DECIMAL(18,4)) AS spend, CAST(attributedConversions14d AS BIGINT) AS orders, clicks, impressions FROM stage_sd_product_ads) GROUP BY ALL
),
stage_inventory AS (
  SELECT "reportStartDate", "marketplaceName", "asin", "sku", "product_name", "afn_fulfillable_quantity", "load_ms", "load_batch_id", "load_user_id", client_name, date, country_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(date, '%Y-%m-%d'), ''), coalesce(CAST(sku AS VARCHAR), ''), coalesce(CAST(asin AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, "reportStartDate", "marketplaceName", "asin", "sku", "product_name", "afn_fulfillable_quantity", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name, CAST(timezone('America/Los_Angeles', reportStartDate) AS DATE) AS date, CASE marketplaceName WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'MX' THEN 'Mexico' ELSE marketplaceName END AS country_name FROM inventory_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "marketplaceName", "date", "sku", "asin" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "reportStartDate" DESC NULLS LAST, "product_name" DESC NULLS LAST, "afn_fulfillable_quantity" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
product_stock_daily AS (
  SELECT date AS report_date, client_name, country_name, asin, product_name,
    CAST(coalesce(sum(afn_fulfillable_quantity), 0) AS BIGINT) AS StockUnits FROM stage_inventory GROUP BY ALL
),
stage_traffic AS (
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
product_sessions_buybox AS (
  SELECT report_date, client_name, country_name, asin, CAST(sum(coalesce(sessions, 0)) AS BIGINT) AS Clicks,
    avg(coalesce(buy_box_pct, 0.0)) AS BuyBoxPercent FROM traffic_fact GROUP BY ALL
),
threshold_pivot AS (
  SELECT client_name, countryname, month, CAST(sum(CASE WHEN kpi_name = 'ACOS' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ACOS, CAST(sum(CASE WHEN kpi_name = 'ACOS' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ACOS, CAST(sum(CASE WHEN kpi_name = 'AdSpend' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdSpend, CAST(sum(CASE WHEN kpi_name = 'AdSpend' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdSpend, CAST(sum(CASE WHEN kpi_name = 'AOV' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AOV, CAST(sum(CASE WHEN kpi_name = 'AOV' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AOV, CAST(sum(CASE WHEN kpi_name = 'AvgOfferCount' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AvgOfferCount, CAST(sum(CASE WHEN kpi_name = 'AvgOfferCount' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AvgOfferCount, CAST(sum(CASE WHEN kpi_name = 'AdCR' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdCR, CAST(sum(CASE WHEN kpi_name = 'AdCR' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdCR, CAST(sum(CASE WHEN kpi_name = 'AdCTR' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdCTR, CAST(sum(CASE WHEN kpi_name = 'AdCTR' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdCTR, CAST(sum(CASE WHEN kpi_name = 'AdImpressions' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdImpressions, CAST(sum(CASE WHEN kpi_name = 'AdImpressions' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdImpressions, CAST(sum(CASE WHEN kpi_name = 'Orders' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Orders, CAST(sum(CASE WHEN kpi_name = 'Orders' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Orders, CAST(sum(CASE WHEN kpi_name = 'UnitPrice' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_UnitPrice, CAST(sum(CASE WHEN kpi_name = 'UnitPrice' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_UnitPrice, CAST(sum(CASE WHEN kpi_name = 'ReturnRate' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ReturnRate, CAST(sum(CASE WHEN kpi_name = 'ReturnRate' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ReturnRate, CAST(sum(CASE WHEN kpi_name = 'ReturnedUnits' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ReturnedUnits, CAST(sum(CASE WHEN kpi_name = 'ReturnedUnits' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ReturnedUnits, CAST(sum(CASE WHEN kpi_name = 'BuyBoxPercent' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_BuyBoxPercent, CAST(sum(CASE WHEN kpi_name = 'BuyBoxPercent' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_BuyBoxPercent, CAST(sum(CASE WHEN kpi_name = 'AdSales' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdSales, CAST(sum(CASE WHEN kpi_name = 'AdSales' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdSales, CAST(sum(CASE WHEN kpi_name = 'TotalSales' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_TotalSales, CAST(sum(CASE WHEN kpi_name = 'TotalSales' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_TotalSales, CAST(sum(CASE WHEN kpi_name = 'TACOS' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_TACOS, CAST(sum(CASE WHEN kpi_name = 'TACOS' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_TACOS, CAST(sum(CASE WHEN kpi_name = 'Clicks' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Clicks, CAST(sum(CASE WHEN kpi_name = 'Clicks' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Clicks, CAST(sum(CASE WHEN kpi_name = 'Units' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Units, CAST(sum(CASE WHEN kpi_name = 'Units' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Units, CAST(sum(CASE WHEN kpi_name = 'UnitsPerOrder' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_UnitsPerOrder, CAST(sum(CASE WHEN kpi_name = 'UnitsPerOrder' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_UnitsPerOrder FROM kpi_thresholds GROUP BY ALL
),
spend AS (
  SELECT report_date, client_name, country_name, asin, coalesce(sum(spend), 0) AS spend FROM product_ad_fact
  WHERE ad_type IN ('SponsoredProduct', 'SponsoredDisplay') AND report_date IS NOT NULL AND asin IS NOT NULL GROUP BY ALL
),
judged AS (
  SELECT s.*,
    EXISTS (SELECT 1 FROM product_stock_daily k WHERE k.report_date = s.report_date AND k.client_name = s.client_name
      AND k.country_name = s.country_name AND k.asin = s.asin HAVING count(*) > 0 AND sum(k.StockUnits) = 0) AS sold_out,
    EXISTS (SELECT 1 FROM product_sessions_buybox b JOIN threshold_pivot t ON t.client_name = b.client_name
        AND t.countryname = b.country_name AND t.month = strftime(b.report_date, '%B')
      WHERE b.report_date = s.report_date AND b.client_name = s.client_name AND b.country_name = s.country_name
        AND b.asin = s.asin AND b.BuyBoxPercent < CAST(t.thp_BuyBoxPercent AS DOUBLE) / 100) AS outbid
  FROM spend s
)
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, client_name, country_name, asin,
  CAST(sum(spend) AS DECIMAL(28,4)) AS ad_spend,
  CAST(sum(CASE WHEN sold_out THEN spend ELSE 0 END) AS DECIMAL(28,4)) AS out_of_stock_spend,
  CAST(sum(CASE WHEN outbid AND NOT sold_out THEN spend ELSE 0 END) AS DECIMAL(28,4)) AS buy_box_lost_spend,
  CASE WHEN sum(spend) <> 0 THEN CAST(sum(CASE WHEN sold_out OR outbid THEN spend ELSE 0 END) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS wasted_share
FROM judged GROUP BY ALL
