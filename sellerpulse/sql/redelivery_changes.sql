-- Reference statement for the job of the same name (DuckDB).
WITH redelivery_changes AS (
  SELECT client_name, campaignId, campaignName, reportDate, deliveries, first_load_ms, last_load_ms, first_cost, last_cost,
    first_cost IS DISTINCT FROM last_cost AS cost_changed FROM (
    SELECT client_name, campaignId, campaignName, reportDate,
      count(DISTINCT (load_ms, load_batch_id)) AS deliveries,
      first(load_ms ORDER BY load_ms, load_batch_id, "shard" NULLS FIRST, "countryName" NULLS FIRST, "profileId" NULLS FIRST, "accountId" NULLS FIRST, "accountName" NULLS FIRST, "impressions" NULLS FIRST, "clicks" NULLS FIRST, "cost" NULLS FIRST, "campaignStatus" NULLS FIRST, "campaignBudget" NULLS FIRST, "bidPlus" NULLS FIRST, "attributedConversions1d" NULLS FIRST, "attributedConversions1dSameSKU" NULLS FIRST, "attributedSales1d" NULLS FIRST, "attributedSales1dSameSKU" NULLS FIRST, "attributedUnitsOrdered1d" NULLS FIRST, "attributedUnitsOrdered1dSameSKU" NULLS FIRST, "attributedConversions7d" NULLS FIRST, "attributedConversions7dSameSKU" NULLS FIRST, "attributedSales7d" NULLS FIRST, "attributedSales7dSameSKU" NULLS FIRST, "attributedUnitsOrdered7d" NULLS FIRST, "attributedUnitsOrdered7dSameSKU" NULLS FIRST, "attributedConversions14d" NULLS FIRST, "attributedConversions14dSameSKU" NULLS FIRST, "attributedSales14d" NULLS FIRST, "attributedSales14dSameSKU" NULLS FIRST, "attributedUnitsOrdered14d" NULLS FIRST, "attributedUnitsOrdered14dSameSKU" NULLS FIRST, "attributedConversions30d" NULLS FIRST, "attributedConversions30dSameSKU" NULLS FIRST, "attributedSales30d" NULLS FIRST, "attributedSales30dSameSKU" NULLS FIRST, "attributedUnitsOrdered30d" NULLS FIRST, "attributedUnitsOrdered30dSameSKU" NULLS FIRST, "load_user_id" NULLS FIRST) AS first_load_ms, last(load_ms ORDER BY load_ms, load_batch_id, "shard" NULLS FIRST, "countryName" NULLS FIRST, "profileId" NULLS FIRST, "accountId" NULLS FIRST, "accountName" NULLS FIRST, "impressions" NULLS FIRST, "clicks" NULLS FIRST, "cost" NULLS FIRST, "campaignStatus" NULLS FIRST, "campaignBudget" NULLS FIRST, "bidPlus" NULLS FIRST, "attributedConversions1d" NULLS FIRST, "attributedConversions1dSameSKU" NULLS FIRST, "attributedSales1d" NULLS FIRST, "attributedSales1dSameSKU" NULLS FIRST, "attributedUnitsOrdered1d" NULLS FIRST, "attributedUnitsOrdered1dSameSKU" NULLS FIRST, "attributedConversions7d" NULLS FIRST, "attributedConversions7dSameSKU" NULLS FIRST, "attributedSales7d" NULLS FIRST, "attributedSales7dSameSKU" NULLS FIRST, "attributedUnitsOrdered7d" NULLS FIRST, "attributedUnitsOrdered7dSameSKU" NULLS FIRST, "attributedConversions14d" NULLS FIRST, "attributedConversions14dSameSKU" NULLS FIRST, "attributedSales14d" NULLS FIRST, "attributedSales14dSameSKU" NULLS FIRST, "attributedUnitsOrdered14d" NULLS FIRST, "attributedUnitsOrdered14dSameSKU" NULLS FIRST, "attributedConversions30d" NULLS FIRST, "attributedConversions30dSameSKU" NULLS FIRST, "attributedSales30d" NULLS FIRST, "attributedSales30dSameSKU" NULLS FIRST, "attributedUnitsOrdered30d" NULLS FIRST, "attributedUnitsOrdered30dSameSKU" NULLS FIRST, "load_user_id" NULLS FIRST) AS last_load_ms,
      first(cost ORDER BY load_ms, load_batch_id, "shard" NULLS FIRST, "countryName" NULLS FIRST, "profileId" NULLS FIRST, "accountId" NULLS FIRST, "accountName" NULLS FIRST, "impressions" NULLS FIRST, "clicks" NULLS FIRST, "cost" NULLS FIRST, "campaignStatus" NULLS FIRST, "campaignBudget" NULLS FIRST, "bidPlus" NULLS FIRST, "attributedConversions1d" NULLS FIRST, "attributedConversions1dSameSKU" NULLS FIRST, "attributedSales1d" NULLS FIRST, "attributedSales1dSameSKU" NULLS FIRST, "attributedUnitsOrdered1d" NULLS FIRST, "attributedUnitsOrdered1dSameSKU" NULLS FIRST, "attributedConversions7d" NULLS FIRST, "attributedConversions7dSameSKU" NULLS FIRST, "attributedSales7d" NULLS FIRST, "attributedSales7dSameSKU" NULLS FIRST, "attributedUnitsOrdered7d" NULLS FIRST, "attributedUnitsOrdered7dSameSKU" NULLS FIRST, "attributedConversions14d" NULLS FIRST, "attributedConversions14dSameSKU" NULLS FIRST, "attributedSales14d" NULLS FIRST, "attributedSales14dSameSKU" NULLS FIRST, "attributedUnitsOrdered14d" NULLS FIRST, "attributedUnitsOrdered14dSameSKU" NULLS FIRST, "attributedConversions30d" NULLS FIRST, "attributedConversions30dSameSKU" NULLS FIRST, "attributedSales30d" NULLS FIRST, "attributedSales30dSameSKU" NULLS FIRST, "attributedUnitsOrdered30d" NULLS FIRST, "attributedUnitsOrdered30dSameSKU" NULLS FIRST, "load_user_id" NULLS FIRST) AS first_cost, last(cost ORDER BY load_ms, load_batch_id, "shard" NULLS FIRST, "countryName" NULLS FIRST, "profileId" NULLS FIRST, "accountId" NULLS FIRST, "accountName" NULLS FIRST, "impressions" NULLS FIRST, "clicks" NULLS FIRST, "cost" NULLS FIRST, "campaignStatus" NULLS FIRST, "campaignBudget" NULLS FIRST, "bidPlus" NULLS FIRST, "attributedConversions1d" NULLS FIRST, "attributedConversions1dSameSKU" NULLS FIRST, "attributedSales1d" NULLS FIRST, "attributedSales1dSameSKU" NULLS FIRST, "attributedUnitsOrdered1d" NULLS FIRST, "attributedUnitsOrdered1dSameSKU" NULLS FIRST, "attributedConversions7d" NULLS FIRST, "attributedConversions7dSameSKU" NULLS FIRST, "attributedSales7d" NULLS FIRST, "attributedSales7dSameSKU" NULLS FIRST, "attributedUnitsOrdered7d" NULLS FIRST, "attributedUnitsOrdered7dSameSKU" NULLS FIRST, "attributedConversions14d" NULLS FIRST, "attributedConversions14dSameSKU" NULLS FIRST, "attributedSales14d" NULLS FIRST, "attributedSales14dSameSKU" NULLS FIRST, "attributedUnitsOrdered14d" NULLS FIRST, "attributedUnitsOrdered14dSameSKU" NULLS FIRST, "attributedConversions30d" NULLS FIRST, "attributedConversions30dSameSKU" NULLS FIRST, "attributedSales30d" NULLS FIRST, "attributedSales30dSameSKU" NULLS FIRST, "attributedUnitsOrdered30d" NULLS FIRST, "attributedUnitsOrdered30dSameSKU" NULLS FIRST, "load_user_id" NULLS FIRST) AS last_cost
    FROM (SELECT *, split_part(shard, '_', 1) AS client_name FROM sp_campaign_report) GROUP BY ALL) WHERE deliveries >= 2
)
SELECT * FROM redelivery_changes
