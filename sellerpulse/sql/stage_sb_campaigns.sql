-- Reference statement for the job of the same name (DuckDB).
WITH stage_sb_campaigns AS (
  SELECT "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "campaignBudgetType", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedOrdersNewToBrand14d", "attributedSalesNewToBrand14d", "attributedUnitsOrderedNewToBrand14d", "attributedOrdersNewToBrandPercentage14d", "attributedSalesNewToBrandPercentage14d", "attributedUnitsOrderedNewToBrandPercentage14d", "attributedOrderRateNewToBrand14d", "attributedDetailPageViewsClicks14d", "unitsSold14d", "dpv14d", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(client_name AS VARCHAR), ''), coalesce(CAST(countryName AS VARCHAR), ''), coalesce(CAST(accountId AS VARCHAR), ''), coalesce(CAST(campaignName AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, CASE WHEN regexp_matches("reportDate", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime("reportDate", '%Y-%m-%d') AS DATE) WHEN regexp_matches("reportDate", '^[0-9]{8}$') THEN CAST(try_strptime("reportDate", '%Y%m%d') AS DATE) END AS "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "campaignBudgetType", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedOrdersNewToBrand14d", "attributedSalesNewToBrand14d", "attributedUnitsOrderedNewToBrand14d", "attributedOrdersNewToBrandPercentage14d", "attributedSalesNewToBrandPercentage14d", "attributedUnitsOrderedNewToBrandPercentage14d", "attributedOrderRateNewToBrand14d", "attributedDetailPageViewsClicks14d", "unitsSold14d", "dpv14d", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sb_campaign_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "campaignId", "reportDate" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "profileId" DESC NULLS LAST, "accountId" DESC NULLS LAST, "accountName" DESC NULLS LAST, "campaignName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "campaignStatus" DESC NULLS LAST, "campaignBudget" DESC NULLS LAST, "campaignBudgetType" DESC NULLS LAST, "attributedConversions14d" DESC NULLS LAST, "attributedConversions14dSameSKU" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedSales14dSameSKU" DESC NULLS LAST, "attributedOrdersNewToBrand14d" DESC NULLS LAST, "attributedSalesNewToBrand14d" DESC NULLS LAST, "attributedUnitsOrderedNewToBrand14d" DESC NULLS LAST, "attributedOrdersNewToBrandPercentage14d" DESC NULLS LAST, "attributedSalesNewToBrandPercentage14d" DESC NULLS LAST, "attributedUnitsOrderedNewToBrandPercentage14d" DESC NULLS LAST, "attributedOrderRateNewToBrand14d" DESC NULLS LAST, "attributedDetailPageViewsClicks14d" DESC NULLS LAST, "unitsSold14d" DESC NULLS LAST, "dpv14d" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
)
SELECT * FROM stage_sb_campaigns
