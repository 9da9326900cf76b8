-- Reference statement for the job of the same name (DuckDB).
WITH stage_sp_product_ads AS (
  SELECT "reportDate", "countryName", "campaignId", "campaignName", "impressions", "clicks", "cost", "asin", "adGroupId", "adId", "attributedSales7d", "attributedSales14d", "attributedConversions7d", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(CAST(client_name AS VARCHAR), ''), coalesce(strftime(reportDate, '%Y-%m-%d'), ''), coalesce(CAST(asin AS VARCHAR), ''), coalesce(CAST(campaignId AS VARCHAR), ''), coalesce(CAST(adGroupId AS VARCHAR), ''), coalesce(CAST(adId AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, "reportDate", "countryName", "campaignId", "campaignName", "impressions", "clicks", "cost", "asin", "adGroupId", "adId", "attributedSales7d", "attributedSales14d", "attributedConversions7d", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM sp_product_ad_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "reportDate", "campaignId", "adGroupId", "asin", "adId" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "countryName" DESC NULLS LAST, "campaignName" DESC NULLS LAST, "impressions" DESC NULLS LAST, "clicks" DESC NULLS LAST, "cost" DESC NULLS LAST, "attributedSales7d" DESC NULLS LAST, "attributedSales14d" DESC NULLS LAST, "attributedConversions7d" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
)
SELECT * FROM stage_sp_product_ads
