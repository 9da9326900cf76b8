-- Reference statement for the job of the same name (DuckDB).
WITH stage_sp_campaigns AS (
  SELECT "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "bidPlus", "attributedConversions1d", "attributedConversions1dSameSKU", "attributedSales1d", "attributedSales1dSameSKU", "attributedUnitsOrdered1d", "attributedUnitsOrdered1dSameSKU", "attributedConversions7d", "attributedConversions7dSameSKU", "attributedSales7d", "attributedSales7dSameSKU", "attributedUnitsOrdered7d", "attributedUnitsOrdered7dSameSKU", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedUnitsOrdered14d", "attributedUnitsOrdered14dSameSKU", "attributedConversions30d", "attributedConversions30dSameSKU", "attributedSales30d", "attributedSales30dSameSKU", "attributedUnitsOrdered30d", "attributedUnitsOrdered30dSameSKU", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(campaignName AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, "reportDate", "countryName", "profileId", "accountId", "accountName", "campaignId", "campaignName", "impressions", "clicks", "cost", "campaignStatus", "campaignBudget", "bidPlus", "attributedConversions1d", "attributedConversions1dSameSKU", "attributedSales1d", "attributedSales1dSameSKU", "attributedUnitsOrdered1d", "attributedUnitsOrdered1dSameSKU", "attributedConversions7d", "attributedConversions7dSameSKU", "attributedSales7d", "attributedSales7dSameSKU", "attributedUnitsOrdered7d", "attributedUnitsOrdered7dSameSKU", "attributedConversions14d", "attributedConversions14dSameSKU", "attributedSales14d", "attributedSales14dSameSKU", "attributedUnitsOrdered14d", "attributedUnitsOrdered14dSameSKU", "attributedConversions30d", "attributedConversions30dSameSKU", "attributedSales30d", "attributedSales30dSameSKU", "attributedUnitsOrdered30d", "attributedUnitsOrdered30dSameSKU", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sp_campaign_report 
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "campaignId", "campaignName", "reportDate" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "profileId" DESC NULLS LAST, "accountId" DESC NULLS LAST, "accountName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "campaignStatus" DESC NULLS LAST, "campaignBudget" DESC NULLS LAST, "bidPlus" DESC NULLS LAST, "attributedConversions1d" DESC NULLS LAST, "attributedConversions1dSameSKU" DESC NULLS LAST, "attributedSales1d" DESC NULLS LAST, "attributedSales1dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered1d" DESC NULLS LAST, "attributedUnitsOrdered1dSameSKU" DESC NULLS LAST, "attributedConversions7d" DESC NULLS LAST, "attributedConversions7dSameSKU" DESC NULLS LAST, "attributedSales7d" DESC NULLS LAST, "attributedSales7dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered7d" DESC NULLS LAST, "attributedUnitsOrdered7dSameSKU" DESC NULLS LAST, "attributedConversions14d" DESC NULLS LAST, "attributedConversions14dSameSKU" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedSales14dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered14d" DESC NULLS LAST, "attributedUnitsOrdered14dSameSKU" DESC NULLS LAST, "attributedConversions30d" DESC NULLS LAST, "attributedConversions30dSameSKU" DESC NULLS LAST, "attributedSales30d" DESC NULLS LAST, "attributedSales30dSameSKU" DESC NULLS LAST, "attributedUnitsOrdered30d" DESC NULLS LAST, "attributedUnitsOrdered30dSameSKU" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
)
SELECT * FROM stage_sp_campaigns
