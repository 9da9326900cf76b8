-- Reference statement for the job of the same name (DuckDB).
WITH stage_orders AS (
  SELECT "amazon_order_id", "merchant_order_id", "purchase_date", "last_updated_date", "order_status", "fulfillment_channel", "sales_channel", "order_channel", "url", "ship_service_level", "product_name", "sku", "asin", "item_status", "quantity", "currency", "item_price", "item_tax", "shipping_price", "shipping_tax", "gift_wrap_price", "gift_wrap_tax", "item_promotion_discount", "ship_promotion_discount", "ship_city", "ship_state", "ship_postal_code", "ship_country", "promotion_ids", "number_of_items", "item_extensions_data", "is_business_order", "purchase_order_number", "price_designation", "buyer_company_name", "address_type", "customized_url", "customized_page", "is_replacement_order", "original_order_id", "licensee_name", "license_number", "license_state", "license_expiration_date", "ReportstartDate", "ReportendDate", "load_ms", "load_batch_id", "load_user_id", client_name, country_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key, md5(concat_ws('-', coalesce(CAST(client_name AS VARCHAR), ''), coalesce(strftime(timezone('UTC', purchase_date), '%Y-%m-%d %H:%M:%S'), ''), coalesce(CAST(amazon_order_id AS VARCHAR), ''), coalesce(CAST(sku AS VARCHAR), ''), coalesce(CAST(asin AS VARCHAR), ''))) AS row_key FROM (
    SELECT shard, "amazon_order_id", "merchant_order_id", "purchase_date", "last_updated_date", "order_status", "fulfillment_channel", "sales_channel", "order_channel", "url", "ship_service_level", "product_name", "sku", "asin", "item_status", "quantity", "currency", "item_price", "item_tax", "shipping_price", "shipping_tax", "gift_wrap_price", "gift_wrap_tax", "item_promotion_discount", "ship_promotion_discount", "ship_city", "ship_state", "ship_postal_code", "ship_country", "promotion_ids", "number_of_items", "item_extensions_data", "is_business_order", "purchase_order_number", "price_designation", "buyer_company_name", "address_type", "customized_url", "customized_page", "is_replacement_order", "original_order_id", "licensee_name", "license_number", "license_state", "license_expiration_date", "ReportstartDate", "ReportendDate", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name, CASE sales_channel WHEN 'Amazon.com' THEN 'United States' WHEN 'Amazon.ca' THEN 'Canada' WHEN 'Amazon.com.mx' THEN 'Mexico' END AS country_name FROM order_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "amazon_order_id", "asin", "sku" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "merchant_order_id" DESC NULLS LAST, "purchase_date" DESC NULLS LAST, "last_updated_date" DESC NULLS LAST, "order_status" DESC NULLS LAST, "fulfillment_channel" DESC NULLS LAST, "sales_channel" DESC NULLS LAST, "order_channel" DESC NULLS LAST, "url" DESC NULLS LAST, "ship_service_level" DESC NULLS LAST, "product_name" DESC NULLS LAST, "item_status" DESC NULLS LAST, "quantity" DESC NULLS LAST, "currency" DESC NULLS LAST, "item_price" DESC NULLS LAST, "item_tax" DESC NULLS LAST, "shipping_price" DESC NULLS LAST, "shipping_tax" DESC NULLS LAST, "gift_wrap_price" DESC NULLS LAST, "gift_wrap_tax" DESC NULLS LAST, "item_promotion_discount" DESC NULLS LAST, "ship_promotion_discount" DESC NULLS LAST, "ship_city" DESC NULLS LAST, "ship_state" DESC NULLS LAST, "ship_postal_code" DESC NULLS LAST, "ship_country" DESC NULLS LAST, "promotion_ids" DESC NULLS LAST, "number_of_items" DESC NULLS LAST, "item_extensions_data" DESC NULLS LAST, "is_business_order" DESC NULLS LAST, "purchase_order_number" DESC NULLS LAST, "price_designation" DESC NULLS LAST, "buyer_company_name" DESC NULLS LAST, "address_type" DESC NULLS LAST, "customized_url" DESC NULLS LAST, "customized_page" DESC NULLS LAST, "is_replacement_order" DESC NULLS LAST, "original_order_id" DESC NULLS LAST, "licensee_name" DESC NULLS LAST, "license_number" DESC NULLS LAST, "license_state" DESC NULLS LAST, "license_expiration_date" DESC NULLS LAST, "ReportstartDate" DESC NULLS LAST, "ReportendDate" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
stage_catalog AS (
  SELECT client_name, marketplaceName,
    CASE marketplaceName WHEN 'US' THEN 'Amazon.com' WHEN 'CA' THEN 'Amazon.ca' WHEN 'MX' THEN 'Amazon.com.mx' WHEN 'Mexico' THEN 'Amazon.com.mx'
      WHEN 'UK' THEN 'Amazon.co.uk' WHEN 'Germany' THEN 'Amazon.de' WHEN 'France' THEN 'Amazon.fr' WHEN 'Italy' THEN 'Amazon.it'
      WHEN 'Spain' THEN 'Amazon.es' WHEN 'Sweden' THEN 'Amazon.se' WHEN 'Poland' THEN 'Amazon.pl' WHEN 'Turkey' THEN 'Amazon.com.tr'
      ELSE marketplaceName END AS sales_channel,
    asin, link, load_ms, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key
  FROM (
    SELECT client_name, marketplaceName, asin, load_ms, img.variant AS variant, img.link AS link FROM (
      SELECT client_name, marketplaceName, asin, load_ms, unnest(o.images) AS img FROM (
        SELECT client_name, marketplaceName, asin, load_ms, unnest(images) AS o FROM (
          SELECT split_part(shard, '_', 1) AS client_name, marketplaceName, ReferenceASIN AS asin, images, load_ms
          FROM catalog_report WHERE NOT contains(lower(shard), 'audit') AND len(images) > 0
          QUALIFY max(load_ms) OVER (PARTITION BY client_name, marketplaceName, asin) = load_ms)))
  ) QUALIFY row_number() OVER (PARTITION BY client_name, marketplaceName, asin
      ORDER BY CASE WHEN variant = 'MAIN' THEN 0 ELSE 1 END, link ASC NULLS LAST) = 1
),
order_fact AS (
  SELECT client_name, order_date, sku, asin, amazon_order_id, order_status, product_name, sales_channel, fulfillment_channel,
    country_name, ship_country, currency, link, part_key,
    CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(item_price) AS DECIMAL(28,4)) AS total_sales,
    CAST(count(DISTINCT amazon_order_id) AS BIGINT) AS orders,
    md5(concat_ws('-', coalesce(CAST(client_name AS VARCHAR), ''), coalesce(strftime(order_date, '%Y-%m-%d'), ''), coalesce(CAST(amazon_order_id AS VARCHAR), ''), coalesce(CAST(sku AS VARCHAR), ''), coalesce(CAST(asin AS VARCHAR), ''))) AS row_key
  FROM (
    SELECT o.*, CAST(timezone('America/Los_Angeles', o.purchase_date) AS DATE) AS order_date, l.link
    FROM stage_orders o LEFT JOIN (SELECT client_name, asin, sales_channel, min(link) AS link FROM stage_catalog GROUP BY ALL) l
      ON o.client_name = l.client_name AND o.asin = l.asin AND o.sales_channel = l.sales_channel
    WHERE o.order_status IN ('Shipped', 'Shipping', 'Pending', 'Cancelled') AND contains(o.sales_channel, 'Amazon.'))
  GROUP BY ALL
),
account_sales_daily AS (
  SELECT order_date AS report_date, client_name, country_name,
    CAST(round(coalesce(sum(total_sales), 0), 0) AS DECIMAL(28,0)) AS TotalSales,
    CAST(coalesce(sum(units), 0) AS BIGINT) AS Units, CAST(coalesce(sum(orders), 0) AS BIGINT) AS Orders
  FROM (SELECT * FROM order_fact QUALIFY part_key = max(part_key) OVER (PARTITION BY row_key)) GROUP BY ALL
),
stage_sp_campaigns AS (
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
),
organic_split AS (
  SELECT s.report_date, s.client_name, s.country_name, s.TotalSales, t.AdSales,
    CAST(CASE WHEN t.AdSales > s.TotalSales THEN 0 ELSE s.TotalSales - t.AdSales END AS DECIMAL(28,4)) AS OrganicSales,
    s.Units, t.AdUnits, CAST(CASE WHEN t.AdUnits > s.Units THEN 0 ELSE s.Units - t.AdUnits END AS BIGINT) AS OrganicUnits,
    s.Orders, t.AdOrders, CAST(CASE WHEN t.AdOrders > s.Orders THEN 0 ELSE s.Orders - t.AdOrders END AS BIGINT) AS OrganicOrders
  FROM account_sales_daily s LEFT JOIN (SELECT * FROM account_ads_by_type WHERE ad_type = 'Total') t
    ON s.report_date = t.report_date AND s.client_name = t.client_name AND s.country_name = t.country_name
),
account_ratios AS (
  SELECT o.report_date, o.client_name, o.country_name,
    CASE WHEN t.AdSpend IS NULL OR o.AdSales IS NULL OR o.AdSales = 0 THEN 0.0 ELSE CAST(t.AdSpend AS DOUBLE) / CAST(o.AdSales AS DOUBLE) END AS ACOS, CASE WHEN t.AdSpend IS NULL OR o.TotalSales IS NULL OR o.TotalSales = 0 THEN 0.0 ELSE CAST(t.AdSpend AS DOUBLE) / CAST(o.TotalSales AS DOUBLE) END AS TACOS, CASE WHEN o.AdOrders IS NULL OR t.AdClicks IS NULL OR t.AdClicks = 0 THEN 0.0 ELSE CAST(o.AdOrders AS DOUBLE) / CAST(t.AdClicks AS DOUBLE) END AS AdCR,
    CASE WHEN t.AdClicks IS NULL OR t.AdImpressions IS NULL OR t.AdImpressions = 0 THEN 0.0 ELSE CAST(t.AdClicks AS DOUBLE) / CAST(t.AdImpressions AS DOUBLE) END AS AdCTR, CASE WHEN o.AdSales IS NULL OR o.AdOrders IS NULL OR o.AdOrders = 0 THEN 0.0 ELSE CAST(o.AdSales AS DOUBLE) / CAST(o.AdOrders AS DOUBLE) END AS AdAOV, CASE WHEN o.OrganicSales IS NULL OR o.OrganicOrders IS NULL OR o.OrganicOrders = 0 THEN 0.0 ELSE CAST(o.OrganicSales AS DOUBLE) / CAST(o.OrganicOrders AS DOUBLE) END AS OrganicAOV
  FROM organic_split o LEFT JOIN (SELECT * FROM account_ads_by_type WHERE ad_type = 'Total') t
    ON o.report_date = t.report_date AND o.client_name = t.client_name AND o.country_name = t.country_name
)
SELECT * FROM account_ratios
