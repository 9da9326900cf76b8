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
campaign_daily AS (
  SELECT *,
    CASE WHEN AdSales = 0 AND AdSpend > 0 THEN 1.0 WHEN AdSales = 0 THEN 0.0 ELSE CAST(AdSpend AS DOUBLE) / CAST(AdSales AS DOUBLE) END AS ACOS,
    CASE WHEN AdClicks = 0 AND AdOrders > 0 THEN 1.0 WHEN AdClicks = 0 THEN 0.0 ELSE CAST(AdOrders AS DOUBLE) / CAST(AdClicks AS DOUBLE) END AS AdCR,
    CASE WHEN AdImpressions = 0 AND AdClicks > 0 THEN 1.0 WHEN AdImpressions = 0 THEN 0.0 ELSE CAST(AdClicks AS DOUBLE) / CAST(AdImpressions AS DOUBLE) END AS AdCTR
  FROM (
    SELECT report_date, client_name, country_name, campaign_id, campaign_name, ad_type,
      CAST(round(coalesce(sum(sales), 0), 0) AS DECIMAL(28,0)) AS AdSales,
      CAST(round(coalesce(sum(spend), 0), 0) AS DECIMAL(28,0)) AS AdSpend,
      CAST(coalesce(sum(orders), 0) AS BIGINT) AS AdOrders,
      CAST(coalesce(sum(clicks), 0) AS BIGINT) AS AdClicks,
      CAST(coalesce(sum(impressions), 0) AS BIGINT) AS AdImpressions
    FROM product_ad_fact GROUP BY ALL)
),
campaign_baselines AS (
  SELECT report_date, client_name, country_name, campaign_id, campaign_name, ad_type, comparison_type, base_AdSales, base_AdSpend, base_AdOrders, base_AdClicks, base_AdImpressions, CASE WHEN (base_AdSales = 0 OR base_AdSales IS NULL) AND base_AdSpend > 0 THEN 1.0 WHEN base_AdSales = 0 OR base_AdSales IS NULL OR base_AdSpend IS NULL THEN 0.0 ELSE CAST(base_AdSpend AS DOUBLE) * 1.0 / CAST(base_AdSales AS DOUBLE) END AS base_ACOS, CASE WHEN (base_AdClicks = 0 OR base_AdClicks IS NULL) AND base_AdOrders > 0 THEN 1.0 WHEN base_AdClicks = 0 OR base_AdClicks IS NULL OR base_AdOrders IS NULL THEN 0.0 ELSE CAST(base_AdOrders AS DOUBLE) * 1.0 / CAST(base_AdClicks AS DOUBLE) END AS base_AdCR, CASE WHEN (base_AdImpressions = 0 OR base_AdImpressions IS NULL) AND base_AdClicks > 0 THEN 1.0 WHEN base_AdImpressions = 0 OR base_AdImpressions IS NULL OR base_AdClicks IS NULL THEN 0.0 ELSE CAST(base_AdClicks AS DOUBLE) * 1.0 / CAST(base_AdImpressions AS DOUBLE) END AS base_AdCTR FROM (SELECT d.*, 'Last 4 SDLW Avg' AS comparison_type, CAST(coalesce((SELECT o.AdSales FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) + coalesce((SELECT o.AdSales FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 14), 0) + coalesce((SELECT o.AdSales FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 21), 0) + coalesce((SELECT o.AdSales FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 28), 0) AS DOUBLE) / 4 AS base_AdSales, CAST(coalesce((SELECT o.AdSpend FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) + coalesce((SELECT o.AdSpend FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 14), 0) + coalesce((SELECT o.AdSpend FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 21), 0) + coalesce((SELECT o.AdSpend FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 28), 0) AS DOUBLE) / 4 AS base_AdSpend, CAST(coalesce((SELECT o.AdOrders FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) + coalesce((SELECT o.AdOrders FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 14), 0) + coalesce((SELECT o.AdOrders FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 21), 0) + coalesce((SELECT o.AdOrders FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 28), 0) AS DOUBLE) / 4 AS base_AdOrders, CAST(coalesce((SELECT o.AdClicks FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) + coalesce((SELECT o.AdClicks FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 14), 0) + coalesce((SELECT o.AdClicks FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 21), 0) + coalesce((SELECT o.AdClicks FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 28), 0) AS DOUBLE) / 4 AS base_AdClicks, CAST(coalesce((SELECT o.AdImpressions FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) + coalesce((SELECT o.AdImpressions FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 14), 0) + coalesce((SELECT o.AdImpressions FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 21), 0) + coalesce((SELECT o.AdImpressions FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 28), 0) AS DOUBLE) / 4 AS base_AdImpressions FROM campaign_daily d UNION ALL SELECT d.*, 'SDLW' AS comparison_type, CAST(coalesce((SELECT o.AdSales FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) AS DOUBLE) AS base_AdSales, CAST(coalesce((SELECT o.AdSpend FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) AS DOUBLE) AS base_AdSpend, CAST(coalesce((SELECT o.AdOrders FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) AS DOUBLE) AS base_AdOrders, CAST(coalesce((SELECT o.AdClicks FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) AS DOUBLE) AS base_AdClicks, CAST(coalesce((SELECT o.AdImpressions FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 7), 0) AS DOUBLE) AS base_AdImpressions FROM campaign_daily d UNION ALL SELECT d.*, 'SDLY' AS comparison_type, CAST(coalesce((SELECT o.AdSales FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 364), 0) AS DOUBLE) AS base_AdSales, CAST(coalesce((SELECT o.AdSpend FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 364), 0) AS DOUBLE) AS base_AdSpend, CAST(coalesce((SELECT o.AdOrders FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 364), 0) AS DOUBLE) AS base_AdOrders, CAST(coalesce((SELECT o.AdClicks FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 364), 0) AS DOUBLE) AS base_AdClicks, CAST(coalesce((SELECT o.AdImpressions FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date = d.report_date - 364), 0) AS DOUBLE) AS base_AdImpressions FROM campaign_daily d UNION ALL SELECT d.*, 'Last 30d Avg' AS comparison_type, coalesce((SELECT CAST(sum(o.AdSales) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 30 AND o.report_date < d.report_date), 0.0) AS base_AdSales, coalesce((SELECT CAST(sum(o.AdSpend) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 30 AND o.report_date < d.report_date), 0.0) AS base_AdSpend, coalesce((SELECT CAST(sum(o.AdOrders) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 30 AND o.report_date < d.report_date), 0.0) AS base_AdOrders, coalesce((SELECT CAST(sum(o.AdClicks) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 30 AND o.report_date < d.report_date), 0.0) AS base_AdClicks, coalesce((SELECT CAST(sum(o.AdImpressions) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 30 AND o.report_date < d.report_date), 0.0) AS base_AdImpressions FROM campaign_daily d UNION ALL SELECT d.*, 'Last 90d Avg' AS comparison_type, coalesce((SELECT CAST(sum(o.AdSales) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 90 AND o.report_date < d.report_date), 0.0) AS base_AdSales, coalesce((SELECT CAST(sum(o.AdSpend) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 90 AND o.report_date < d.report_date), 0.0) AS base_AdSpend, coalesce((SELECT CAST(sum(o.AdOrders) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 90 AND o.report_date < d.report_date), 0.0) AS base_AdOrders, coalesce((SELECT CAST(sum(o.AdClicks) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 90 AND o.report_date < d.report_date), 0.0) AS base_AdClicks, coalesce((SELECT CAST(sum(o.AdImpressions) AS DOUBLE) / count(*) FROM campaign_daily o WHERE d.client_name IS NOT DISTINCT FROM o.client_name AND d.country_name IS NOT DISTINCT FROM o.country_name AND d.campaign_id IS NOT DISTINCT FROM o.campaign_id AND d.campaign_name IS NOT DISTINCT FROM o.campaign_name AND d.ad_type IS NOT DISTINCT FROM o.ad_type AND o.report_date >= d.report_date - 90 AND o.report_date < d.report_date), 0.0) AS base_AdImpressions FROM campaign_daily d)
),
threshold_pivot AS (
  SELECT client_name, countryname, month, CAST(sum(CASE WHEN kpi_name = 'ACOS' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ACOS, CAST(sum(CASE WHEN kpi_name = 'ACOS' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ACOS, CAST(sum(CASE WHEN kpi_name = 'AdSpend' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdSpend, CAST(sum(CASE WHEN kpi_name = 'AdSpend' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdSpend, CAST(sum(CASE WHEN kpi_name = 'AOV' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AOV, CAST(sum(CASE WHEN kpi_name = 'AOV' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AOV, CAST(sum(CASE WHEN kpi_name = 'AvgOfferCount' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AvgOfferCount, CAST(sum(CASE WHEN kpi_name = 'AvgOfferCount' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AvgOfferCount, CAST(sum(CASE WHEN kpi_name = 'AdCR' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdCR, CAST(sum(CASE WHEN kpi_name = 'AdCR' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdCR, CAST(sum(CASE WHEN kpi_name = 'AdCTR' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdCTR, CAST(sum(CASE WHEN kpi_name = 'AdCTR' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdCTR, CAST(sum(CASE WHEN kpi_name = 'AdImpressions' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdImpressions, CAST(sum(CASE WHEN kpi_name = 'AdImpressions' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdImpressions, CAST(sum(CASE WHEN kpi_name = 'Orders' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Orders, CAST(sum(CASE WHEN kpi_name = 'Orders' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Orders, CAST(sum(CASE WHEN kpi_name = 'UnitPrice' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_UnitPrice, CAST(sum(CASE WHEN kpi_name = 'UnitPrice' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_UnitPrice, CAST(sum(CASE WHEN kpi_name = 'ReturnRate' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ReturnRate, CAST(sum(CASE WHEN kpi_name = 'ReturnRate' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ReturnRate, CAST(sum(CASE WHEN kpi_name = 'ReturnedUnits' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ReturnedUnits, CAST(sum(CASE WHEN kpi_name = 'ReturnedUnits' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ReturnedUnits, CAST(sum(CASE WHEN kpi_name = 'BuyBoxPercent' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_BuyBoxPercent, CAST(sum(CASE WHEN kpi_name = 'BuyBoxPercent' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_BuyBoxPercent, CAST(sum(CASE WHEN kpi_name = 'AdSales' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdSales, CAST(sum(CASE WHEN kpi_name = 'AdSales' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdSales, CAST(sum(CASE WHEN kpi_name = 'TotalSales' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_TotalSales, CAST(sum(CASE WHEN kpi_name = 'TotalSales' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_TotalSales, CAST(sum(CASE WHEN kpi_name = 'TACOS' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_TACOS, CAST(sum(CASE WHEN kpi_name = 'TACOS' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_TACOS, CAST(sum(CASE WHEN kpi_name = 'Clicks' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Clicks, CAST(sum(CASE WHEN kpi_name = 'Clicks' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Clicks, CAST(sum(CASE WHEN kpi_name = 'Units' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Units, CAST(sum(CASE WHEN kpi_name = 'Units' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Units, CAST(sum(CASE WHEN kpi_name = 'UnitsPerOrder' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_UnitsPerOrder, CAST(sum(CASE WHEN kpi_name = 'UnitsPerOrder' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_UnitsPerOrder FROM kpi_thresholds GROUP BY ALL
),
campaign_change_status AS (
  SELECT c.report_date, c.client_name, c.country_name, c.campaign_id, c.campaign_name, c.ad_type, b.comparison_type, c.AdSales, CASE WHEN b.base_AdSales <> 0 THEN (CAST(c.AdSales AS DOUBLE) - b.base_AdSales) / b.base_AdSales WHEN c.AdSales <> 0 THEN 1.0 ELSE 0.0 END AS var_AdSales, CAST(CASE WHEN (CASE WHEN b.base_AdSales <> 0 THEN (CAST(c.AdSales AS DOUBLE) - b.base_AdSales) / b.base_AdSales WHEN c.AdSales <> 0 THEN 1.0 ELSE 0.0 END) < -CAST(thp_AdSales AS DOUBLE) AND abs(CAST(c.AdSales AS DOUBLE) - b.base_AdSales) > CAST(thv_AdSales AS DOUBLE) THEN -1 WHEN (CASE WHEN b.base_AdSales <> 0 THEN (CAST(c.AdSales AS DOUBLE) - b.base_AdSales) / b.base_AdSales WHEN c.AdSales <> 0 THEN 1.0 ELSE 0.0 END) > CAST(thp_AdSales AS DOUBLE) AND abs(CAST(c.AdSales AS DOUBLE) - b.base_AdSales) > CAST(thv_AdSales AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS status_AdSales, c.AdSpend, CASE WHEN b.base_AdSpend <> 0 THEN (CAST(c.AdSpend AS DOUBLE) - b.base_AdSpend) / b.base_AdSpend WHEN c.AdSpend <> 0 THEN 1.0 ELSE 0.0 END AS var_AdSpend, CAST(CASE WHEN (CASE WHEN b.base_AdSpend <> 0 THEN (CAST(c.AdSpend AS DOUBLE) - b.base_AdSpend) / b.base_AdSpend WHEN c.AdSpend <> 0 THEN 1.0 ELSE 0.0 END) < -CAST(thp_AdSpend AS DOUBLE) AND abs(CAST(c.AdSpend AS DOUBLE) - b.base_AdSpend) > CAST(thv_AdSpend AS DOUBLE) THEN -1 WHEN (CASE WHEN b.base_AdSpend <> 0 THEN (CAST(c.AdSpend AS DOUBLE) - b.base_AdSpend) / b.base_AdSpend WHEN c.AdSpend <> 0 THEN 1.0 ELSE 0.0 END) > CAST(thp_AdSpend AS DOUBLE) AND abs(CAST(c.AdSpend AS DOUBLE) - b.base_AdSpend) > CAST(thv_AdSpend AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS status_AdSpend, c.AdOrders, CASE WHEN b.base_AdOrders <> 0 THEN (CAST(c.AdOrders AS DOUBLE) - b.base_AdOrders) / b.base_AdOrders WHEN c.AdOrders <> 0 THEN 1.0 ELSE 0.0 END AS var_AdOrders, CAST(CASE WHEN (CASE WHEN b.base_AdOrders <> 0 THEN (CAST(c.AdOrders AS DOUBLE) - b.base_AdOrders) / b.base_AdOrders WHEN c.AdOrders <> 0 THEN 1.0 ELSE 0.0 END) < -CAST(thp_Orders AS DOUBLE) AND abs(CAST(c.AdOrders AS DOUBLE) - b.base_AdOrders) > CAST(thv_Orders AS DOUBLE) THEN -1 WHEN (CASE WHEN b.base_AdOrders <> 0 THEN (CAST(c.AdOrders AS DOUBLE) - b.base_AdOrders) / b.base_AdOrders WHEN c.AdOrders <> 0 THEN 1.0 ELSE 0.0 END) > CAST(thp_Orders AS DOUBLE) AND abs(CAST(c.AdOrders AS DOUBLE) - b.base_AdOrders) > CAST(thv_Orders AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS status_AdOrders, c.AdClicks, CASE WHEN b.base_AdClicks <> 0 THEN (CAST(c.AdClicks AS DOUBLE) - b.base_AdClicks) / b.base_AdClicks WHEN c.AdClicks <> 0 THEN 1.0 ELSE 0.0 END AS var_AdClicks, CAST(CASE WHEN (CASE WHEN b.base_AdClicks <> 0 THEN (CAST(c.AdClicks AS DOUBLE) - b.base_AdClicks) / b.base_AdClicks WHEN c.AdClicks <> 0 THEN 1.0 ELSE 0.0 END) < -CAST(thp_Clicks AS DOUBLE) AND abs(CAST(c.AdClicks AS DOUBLE) - b.base_AdClicks) > CAST(thv_Clicks AS DOUBLE) THEN -1 WHEN (CASE WHEN b.base_AdClicks <> 0 THEN (CAST(c.AdClicks AS DOUBLE) - b.base_AdClicks) / b.base_AdClicks WHEN c.AdClicks <> 0 THEN 1.0 ELSE 0.0 END) > CAST(thp_Clicks AS DOUBLE) AND abs(CAST(c.AdClicks AS DOUBLE) - b.base_AdClicks) > CAST(thv_Clicks AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS status_AdClicks, c.AdImpressions, CASE WHEN b.base_AdImpressions <> 0 THEN (CAST(c.AdImpressions AS DOUBLE) - b.base_AdImpressions) / b.base_AdImpressions WHEN c.AdImpressions <> 0 THEN 1.0 ELSE 0.0 END AS var_AdImpressions, CAST(CASE WHEN (CASE WHEN b.base_AdImpressions <> 0 THEN (CAST(c.AdImpressions AS DOUBLE) - b.base_AdImpressions) / b.base_AdImpressions WHEN c.AdImpressions <> 0 THEN 1.0 ELSE 0.0 END) < -CAST(thp_AdImpressions AS DOUBLE) AND abs(CAST(c.AdImpressions AS DOUBLE) - b.base_AdImpressions) > CAST(thv_AdImpressions AS DOUBLE) THEN -1 WHEN (CASE WHEN b.base_AdImpressions <> 0 THEN (CAST(c.AdImpressions AS DOUBLE) - b.base_AdImpressions) / b.base_AdImpressions WHEN c.AdImpressions <> 0 THEN 1.0 ELSE 0.0 END) > CAST(thp_AdImpressions AS DOUBLE) AND abs(CAST(c.AdImpressions AS DOUBLE) - b.base_AdImpressions) > CAST(thv_AdImpressions AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS status_AdImpressions, c.ACOS, CASE WHEN b.base_ACOS <> 0 THEN (CAST(c.ACOS AS DOUBLE) - b.base_ACOS) / b.base_ACOS WHEN c.ACOS <> 0 THEN 1.0 ELSE 0.0 END AS var_ACOS, CAST(CASE WHEN (CASE WHEN b.base_ACOS <> 0 THEN (CAST(c.ACOS AS DOUBLE) - b.base_ACOS) / b.base_ACOS WHEN c.ACOS <> 0 THEN 1.0 ELSE 0.0 END) < -CAST(thp_ACOS AS DOUBLE) AND abs(CAST(c.ACOS AS DOUBLE) - b.base_ACOS) > CAST(thv_ACOS AS DOUBLE) THEN -1 WHEN (CASE WHEN b.base_ACOS <> 0 THEN (CAST(c.ACOS AS DOUBLE) - b.base_ACOS) / b.base_ACOS WHEN c.ACOS <> 0 THEN 1.0 ELSE 0.0 END) > CAST(thp_ACOS AS DOUBLE) AND abs(CAST(c.ACOS AS DOUBLE) - b.base_ACOS) > CAST(thv_ACOS AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS status_ACOS, c.AdCR, CASE WHEN b.base_AdCR <> 0 THEN (CAST(c.AdCR AS DOUBLE) - b.base_AdCR) / b.base_AdCR WHEN c.AdCR <> 0 THEN 1.0 ELSE 0.0 END AS var_AdCR, CAST(CASE WHEN (CASE WHEN b.base_AdCR <> 0 THEN (CAST(c.AdCR AS DOUBLE) - b.base_AdCR) / b.base_AdCR WHEN c.AdCR <> 0 THEN 1.0 ELSE 0.0 END) < -CAST(thp_AdCR AS DOUBLE) AND abs(CAST(c.AdCR AS DOUBLE) - b.base_AdCR) > CAST(thv_AdCR AS DOUBLE) THEN -1 WHEN (CASE WHEN b.base_AdCR <> 0 THEN (CAST(c.AdCR AS DOUBLE) - b.base_AdCR) / b.base_AdCR WHEN c.AdCR <> 0 THEN 1.0 ELSE 0.0 END) > CAST(thp_AdCR AS DOUBLE) AND abs(CAST(c.AdCR AS DOUBLE) - b.base_AdCR) > CAST(thv_AdCR AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS status_AdCR, c.AdCTR, CASE WHEN b.base_AdCTR <> 0 THEN (CAST(c.AdCTR AS DOUBLE) - b.base_AdCTR) / b.base_AdCTR WHEN c.AdCTR <> 0 THEN 1.0 ELSE 0.0 END AS var_AdCTR, CAST(CASE WHEN (CASE WHEN b.base_AdCTR <> 0 THEN (CAST(c.AdCTR AS DOUBLE) - b.base_AdCTR) / b.base_AdCTR WHEN c.AdCTR <> 0 THEN 1.0 ELSE 0.0 END) < -CAST(thp_AdCTR AS DOUBLE) AND abs(CAST(c.AdCTR AS DOUBLE) - b.base_AdCTR) > CAST(thv_AdCTR AS DOUBLE) THEN -1 WHEN (CASE WHEN b.base_AdCTR <> 0 THEN (CAST(c.AdCTR AS DOUBLE) - b.base_AdCTR) / b.base_AdCTR WHEN c.AdCTR <> 0 THEN 1.0 ELSE 0.0 END) > CAST(thp_AdCTR AS DOUBLE) AND abs(CAST(c.AdCTR AS DOUBLE) - b.base_AdCTR) > CAST(thv_AdCTR AS DOUBLE) THEN 1 ELSE 0 END AS INTEGER) AS status_AdCTR FROM campaign_daily c JOIN campaign_baselines b ON c.client_name IS NOT DISTINCT FROM b.client_name AND c.country_name IS NOT DISTINCT FROM b.country_name AND c.campaign_id IS NOT DISTINCT FROM b.campaign_id AND c.campaign_name IS NOT DISTINCT FROM b.campaign_name AND c.ad_type IS NOT DISTINCT FROM b.ad_type AND c.report_date = b.report_date JOIN threshold_pivot t ON t.client_name = c.client_name AND t.countryname = c.country_name AND t.month = strftime(c.report_date, '%B')
)
SELECT * FROM campaign_change_status
