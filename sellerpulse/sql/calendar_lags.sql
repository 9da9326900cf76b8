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
calendar_lags AS (
  SELECT d.report_date, d.client_name, d.country_name, d.campaign_id, d.campaign_name, d.ad_type, d.AdSpend, l7.AdSpend AS lag_7, l14.AdSpend AS lag_14, l21.AdSpend AS lag_21, l28.AdSpend AS lag_28, l364.AdSpend AS lag_364 FROM campaign_daily d LEFT JOIN campaign_daily l7 ON d.client_name IS NOT DISTINCT FROM l7.client_name AND d.country_name IS NOT DISTINCT FROM l7.country_name AND d.campaign_id IS NOT DISTINCT FROM l7.campaign_id AND d.campaign_name IS NOT DISTINCT FROM l7.campaign_name AND d.ad_type IS NOT DISTINCT FROM l7.ad_type AND l7.report_date = d.report_date - 7 LEFT JOIN campaign_daily l14 ON d.client_name IS NOT DISTINCT FROM l14.client_name AND d.country_name IS NOT DISTINCT FROM l14.country_name AND d.campaign_id IS NOT DISTINCT FROM l14.campaign_id AND d.campaign_name IS NOT DISTINCT FROM l14.campaign_name AND d.ad_type IS NOT DISTINCT FROM l14.ad_type AND l14.report_date = d.report_date - 14 LEFT JOIN campaign_daily l21 ON d.client_name IS NOT DISTINCT FROM l21.client_name AND d.country_name IS NOT DISTINCT FROM l21.country_name AND d.campaign_id IS NOT DISTINCT FROM l21.campaign_id AND d.campaign_name IS NOT DISTINCT FROM l21.campaign_name AND d.ad_type IS NOT DISTINCT FROM l21.ad_type AND l21.report_date = d.report_date - 21 LEFT JOIN campaign_daily l28 ON d.client_name IS NOT DISTINCT FROM l28.client_name AND d.country_name IS NOT DISTINCT FROM l28.country_name AND d.campaign_id IS NOT DISTINCT FROM l28.campaign_id AND d.campaign_name IS NOT DISTINCT FROM l28.campaign_name AND d.ad_type IS NOT DISTINCT FROM l28.ad_type AND l28.report_date = d.report_date - 28 LEFT JOIN campaign_daily l364 ON d.client_name IS NOT DISTINCT FROM l364.client_name AND d.country_name IS NOT DISTINCT FROM l364.country_name AND d.campaign_id IS NOT DISTINCT FROM l364.campaign_id AND d.campaign_name IS NOT DISTINCT FROM l364.campaign_name AND d.ad_type IS NOT DISTINCT FROM l364.ad_type AND l364.report_date = d.report_date - 364
)
SELECT * FROM calendar_lags
