-- Reference statement for the job of the same name (DuckDB).
WITH stage_sp_campaigns AS (
  SELECT "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "bidPlus", "attributedConversions1d", "attributedConversions1dSameSKU", "attributedSales1d", "attributedSales1dSameSKU", "attributedUnitsOrdered1d", "attributedUnitsOrdered1dSameSKU", "attributedConversions7d", "attributedConversions7dSameSKU", "attributedSales7d", "attributedSales7dSameSKU", "attributedUnitsOrdered7d", "attributedUnitsOrdered7dSameSKU", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedUnitsOrdered14d", "attributedUnitsOrdered14dSameSKU", "attributedConversions30d", "attributedConversions30dSameSKU", "attributedSales30d", "attributedSales30dSameSKU", "attributedUnitsOrdered30d", "attributedUnitsOrdered30dSameSKU", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(campaignName AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "bidPlus", "attributedConversions1d", "attributedConversions1dSameSKU", "attributedSales1d", "attributedSales1dSameSKU", "attributedUnitsOrdered1d", "attributedUnitsOrdered1dSameSKU", "attributedConversions7d", "attributedConversions7dSameSKU", "attributedSales7d", "attributedSales7dSameSKU", "attributedUnitsOrdered7d", "attributedUnitsOrdered7dSameSKU", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedUnitsOrdered14d", "attributedUnitsOrdered14dSameSKU", "attributedConversions30d", "attributedConversions30dSameSKU", "attributedSales30d", "attributedSales30dSameSKU", "attributedUnitsOrdered30d", "attributedUnitsOrdered30dSameSKU", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sp_campaign_report 
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "campaignId", "campaignName", "reportDate" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "profileId" DESC NULLS LAST, "accountId" DESC NULLS LAST, "accountName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "campaignStatus" DESC NULLS LAST, "campaignBudget" DESC NULLS LAST, "bidPlus" DESC NULLS LAST, "attributedConversions1d" DESC NULLS LAST, "attributedConversions1dSameSKU" DESC NULLS LAST, "attributedSales1d" DESC NULLS LAST, "attributedSales1dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered1d" DESC NULLS LAST, "attributedUnitsOrdered1dSameSKU" DESC NULLS LAST, "attributedConversions7d" DESC NULLS LAST, "attributedConversions7dSameSKU" DESC NULLS LAST, "attributedSales7d" DESC NULLS LAST, "attributedSales7dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered7d" DESC NULLS LAST, "attributedUnitsOrdered7dSameSKU" DESC NULLS LAST, "attributedConversions14d" DESC NULLS LAST, "attributedConversions14dSameSKU" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedSales14dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered14d" DESC NULLS LAST, "attributedUnitsOrdered14dSameSKU" DESC NULLS LAST, "attributedConversions30d" DESC NULLS LAST, "attributedConversions30dSameSKU" DESC NULLS LAST, "attributedSales30d" DESC NULLS LAST, "attributedSales30dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered30d" DESC NULLS LAST, "attributedUnitsOrdered30dSameSKU" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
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
stage_sd_campaigns AS (
  SELECT "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "tactic", "currency", "attributedDPV14d", "attributedUnitsSold14d", "attributedConversions1d", "attributedConversions1dSameSKU", "attributedSales1d", "attributedSales1dSameSKU", "attributedUnitsOrdered1d", "attributedConversions7d", "attributedConversions7dSameSKU", "attributedSales7d", "attributedSales7dSameSKU", "attributedUnitsOrdered7d", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedUnitsOrdered14d", "attributedConversions30d", "attributedConversions30dSameSKU", "attributedSales30d", "attributedSales30dSameSKU", "attributedUnitsOrdered30d", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(client_name AS VARCHAR), ''), coalesce(CAST(countryName AS VARCHAR), ''), coalesce(CAST(accountId AS VARCHAR), ''), coalesce(CAST(profileId AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, CASE WHEN regexp_matches("reportDate", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime("reportDate", '%Y-%m-%d') AS DATE) WHEN regexp_matches("reportDate", '^[0-9]{8}$') THEN CAST(try_strptime("reportDate", '%Y%m%d') AS DATE) END AS "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "tactic", "currency", "attributedDPV14d", "attributedUnitsSold14d", "attributedConversions1d", "attributedConversions1dSameSKU", "attributedSales1d", "attributedSales1dSameSKU", "attributedUnitsOrdered1d", "attributedConversions7d", "attributedConversions7dSameSKU", "attributedSales7d", "attributedSales7dSameSKU", "attributedUnitsOrdered7d", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedUnitsOrdered14d", "attributedConversions30d", "attributedConversions30dSameSKU", "attributedSales30d", "attributedSales30dSameSKU", "attributedUnitsOrdered30d", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sd_campaign_report 
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "campaignId", "reportDate" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "profileId" DESC NULLS LAST, "accountId" DESC NULLS LAST, "accountName" DESC NULLS LAST, "campaignName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "tactic" DESC NULLS LAST, "currency" DESC NULLS LAST, "attributedDPV14d" DESC NULLS LAST, "attributedUnitsSold14d" DESC NULLS LAST, "attributedConversions1d" DESC NULLS LAST, "attributedConversions1dSameSKU" DESC NULLS LAST, "attributedSales1d" DESC NULLS LAST, "attributedSales1dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered1d" DESC NULLS LAST, "attributedConversions7d" DESC NULLS LAST, "attributedConversions7dSameSKU" DESC NULLS LAST, "attributedSales7d" DESC NULLS LAST, "attributedSales7dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered7d" DESC NULLS LAST, "attributedConversions14d" DESC NULLS LAST, "attributedConversions14dSameSKU" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedSales14dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered14d" DESC NULLS LAST, "attributedConversions30d" DESC NULLS LAST, "attributedConversions30dSameSKU" DESC NULLS LAST, "attributedSales30d" DESC NULLS LAST, "attributedSales30dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered30d" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
ad_feeds AS (
  SELECT DISTINCT * FROM (SELECT client_name, countryName AS country_name, 'SponsoredProduct' AS ad_type, reportDate AS report_date, campaignId AS campaign_id, campaignName AS campaign_name, impressions, clicks, CAST(cost AS DECIMAL(18,4)) AS spend, CAST(attributedSales7d AS DECIMAL(18,4)) AS sales, CAST(attributedConversions7d AS BIGINT) AS orders, CAST(attributedUnitsOrdered7d AS BIGINT) AS units, part_key FROM stage_sp_campaigns UNION ALL SELECT client_name, countryName AS country_name, 'SponsoredBrands' AS ad_type, reportDate AS report_date, campaignId AS campaign_id, campaignName AS campaign_name, impressions, clicks, CAST(cost AS DECIMAL(18,4)) AS spend, CAST(attributedSales14d AS DECIMAL(18,4)) AS sales, CAST(attributedConversions14d AS BIGINT) AS orders, CAST(unitsSold14d AS BIGINT) AS units, part_key FROM stage_sb_campaigns UNION ALL SELECT client_name, countryName AS country_name, 'SponsoredBrands Video' AS ad_type, reportDate AS report_date, campaignId AS campaign_id, campaignName AS campaign_name, impressions, clicks, CAST(cost AS DECIMAL(18,4)) AS spend, CAST(attributedSales14d AS DECIMAL(18,4)) AS sales, CAST(attributedConversions14d AS BIGINT) AS orders, CAST(0 AS BIGINT) AS units, part_key FROM stage_sbv_campaigns UNION ALL SELECT client_name, countryName AS country_name, 'SponsoredDisplay' AS ad_type, reportDate AS report_date, campaignId AS campaign_id, campaignName AS campaign_name, impressions, clicks, CAST(cost AS DECIMAL(18,4)) AS spend, CAST(attributedSales7d AS DECIMAL(18,4)) AS sales, CAST(attributedConversions14d AS BIGINT) AS orders, CAST(attributedUnitsOrdered14d AS BIGINT) AS units, part_key FROM stage_sd_campaigns)
),
campaign_ad_fact AS (
  SELECT report_date, client_name, country_name, ad_type, campaign_id, campaign_name, part_key,
    CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(spend) AS DECIMAL(28,4)) AS spend, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
    CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units,
    md5(concat_ws('-', coalesce(strftime(report_date, '%Y-%m-%d'), ''), coalesce(CAST(client_name AS VARCHAR), ''), coalesce(CAST(country_name AS VARCHAR), ''), coalesce(CAST(ad_type AS VARCHAR), ''), coalesce(CAST(campaign_id AS VARCHAR), ''), coalesce(CAST(campaign_name AS VARCHAR), ''))) AS row_key
  FROM ad_feeds GROUP BY ALL
),
account_ads_by_type AS (
  SELECT report_date, client_name, country_name, CASE WHEN grouping(ad_type) = 1 THEN 'Total' ELSE ad_type END AS ad_type,
    CAST(coalesce(sum(spend), 0) AS DECIMAL(28,4)) AS AdSpend, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS AdSales,
    CAST(coalesce(sum(impressions), 0) AS BIGINT) AS AdImpressions, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS AdClicks,
    CAST(coalesce(sum(orders), 0) AS BIGINT) AS AdOrders, CAST(coalesce(sum(units), 0) AS BIGINT) AS AdUnits
  FROM (SELECT * FROM campaign_ad_fact QUALIFY part_key = max(part_key) OVER (PARTITION BY report_date, client_name, country_name, ad_type, campaign_id, campaign_name))
  GROUP BY GROUPING SETS ((report_date, client_name, country_name, ad_type), (report_date, client_name, country_name))
)
SELECT * FROM account_ads_by_type
