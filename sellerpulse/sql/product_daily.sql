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
product_sales_daily AS (
  SELECT order_date AS report_date, client_name, country_name, asin, product_name,
    CAST(round(coalesce(sum(total_sales), 0), 0) AS DECIMAL(28,0)) AS TotalSales,
    CAST(coalesce(sum(orders), 0) AS BIGINT) AS Orders, CAST(coalesce(sum(units), 0) AS BIGINT) AS Units, max(link) AS Link
  FROM (SELECT * FROM order_fact QUALIFY part_key = max(part_key) OVER (PARTITION BY row_key)) GROUP BY ALL
),
stage_sp_product_ads AS (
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
product_ads_daily AS (
  SELECT report_date, client_name, country_name, asin, ad_type,
    CAST(round(coalesce(sum(sales), 0), 0) AS DECIMAL(28,0)) AS AdSales, CAST(round(coalesce(sum(spend), 0), 0) AS DECIMAL(28,0)) AS AdSpend,
    CAST(coalesce(sum(orders), 0) AS BIGINT) AS AdOrders, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS AdClicks,
    CAST(coalesce(sum(impressions), 0) AS BIGINT) AS AdImpressions
  FROM product_ad_fact GROUP BY ALL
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
stage_returns AS (
  SELECT "return_date", "order_id", "sku", "asin", "marketplaceName", "license_plate_number", "quantity", "disposition", "reason", "customer_comments", "load_ms", "load_batch_id", "load_user_id", client_name, (DATE '1970-01-01' + CAST(floor(load_ms / 86400000) AS INTEGER)) AS part_key FROM (
    SELECT shard, "return_date", "order_id", "sku", "asin", "marketplaceName", "license_plate_number", "quantity", "disposition", "reason", "customer_comments", "load_ms", "load_batch_id", "load_user_id", split_part(shard, '_', 1) AS client_name FROM return_report WHERE NOT contains(lower(shard), 'audit')
  ) QUALIFY row_number() OVER (PARTITION BY "client_name", "order_id", "sku", "license_plate_number" ORDER BY load_ms DESC, load_batch_id DESC, "shard" DESC NULLS LAST, "return_date" DESC NULLS LAST, "asin" DESC NULLS LAST, "marketplaceName" DESC NULLS LAST, "quantity" DESC NULLS LAST, "disposition" DESC NULLS LAST, "reason" DESC NULLS LAST, "customer_comments" DESC NULLS LAST, "load_user_id" DESC NULLS LAST) = 1
),
product_returns_daily AS (
  SELECT CAST(timezone('UTC', return_date) AS DATE) AS report_date, client_name,
    CASE marketplaceName WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'MX' THEN 'Mexico' ELSE marketplaceName END AS country_name,
    asin, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS ReturnedUnits FROM stage_returns GROUP BY ALL
),
sales_velocity_30d AS (
  SELECT order_date AS report_date, client_name, country_name, asin, product_name, CAST(sum(coalesce(units, 0)) AS DOUBLE) / 30 AS AvgUnitsSold
  FROM order_fact WHERE order_date >= DATE '2025-01-01' - 30 AND order_date <> DATE '2025-01-01' GROUP BY ALL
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
product_daily AS (
  SELECT *, CASE WHEN (AdSales = 0 OR AdSales IS NULL) AND AdSpend > 0 THEN 1.0 WHEN AdSales = 0 OR AdSales IS NULL OR AdSpend IS NULL THEN 0.0 ELSE CAST(AdSpend AS DOUBLE) * 1.0 / CAST(AdSales AS DOUBLE) END AS ACOS, CASE WHEN (AdClicks = 0 OR AdClicks IS NULL) AND AdOrders > 0 THEN 1.0 WHEN AdClicks = 0 OR AdClicks IS NULL OR AdOrders IS NULL THEN 0.0 ELSE CAST(AdOrders AS DOUBLE) * 1.0 / CAST(AdClicks AS DOUBLE) END AS AdCR, CASE WHEN (AdImpressions = 0 OR AdImpressions IS NULL) AND Clicks > 0 THEN 1.0 WHEN AdImpressions = 0 OR AdImpressions IS NULL OR Clicks IS NULL THEN 0.0 ELSE CAST(Clicks AS DOUBLE) * 1.0 / CAST(AdImpressions AS DOUBLE) END AS AdCTR,
    CASE WHEN (Units = 0 OR Units IS NULL) AND ReturnedUnits > 0 THEN 1.0 WHEN Units = 0 OR Units IS NULL OR ReturnedUnits IS NULL THEN 0.0 ELSE CAST(ReturnedUnits AS DOUBLE) * 1.0 / CAST(Units AS DOUBLE) END AS ReturnRate, CASE WHEN (AvgUnitsSold = 0 OR AvgUnitsSold IS NULL) AND StockUnits > 0 THEN 100.0 WHEN AvgUnitsSold = 0 OR AvgUnitsSold IS NULL OR StockUnits IS NULL THEN 0.0 ELSE CAST(StockUnits AS DOUBLE) * 100.0 / CAST(AvgUnitsSold AS DOUBLE) END AS DaysCoverage
  FROM (
    SELECT s.report_date, s.client_name, s.country_name, s.asin, s.product_name, a.ad_type, s.Link, s.TotalSales, s.Units, s.Orders,
      CAST(coalesce(b.Clicks, 0) AS BIGINT) AS Clicks, CAST(coalesce(a.AdSales, 0) AS DECIMAL(28,0)) AS AdSales,
      CAST(coalesce(a.AdSpend, 0) AS DECIMAL(28,0)) AS AdSpend, CAST(coalesce(a.AdOrders, 0) AS BIGINT) AS AdOrders,
      CAST(coalesce(a.AdClicks, 0) AS BIGINT) AS AdClicks, CAST(coalesce(a.AdImpressions, 0) AS BIGINT) AS AdImpressions,
      coalesce(b.BuyBoxPercent, 0.0) AS BuyBoxPercent, CAST(coalesce(r.ReturnedUnits, 0) AS BIGINT) AS ReturnedUnits,
      CAST(coalesce(k.StockUnits, 0) AS BIGINT) AS StockUnits, coalesce(v.AvgUnitsSold, 0.0) AS AvgUnitsSold
    FROM product_sales_daily s
    LEFT JOIN product_ads_daily a ON s.report_date = a.report_date AND s.client_name = a.client_name AND s.country_name = a.country_name AND s.asin = a.asin
    LEFT JOIN product_sessions_buybox b ON s.report_date = b.report_date AND s.client_name = b.client_name AND s.country_name = b.country_name AND s.asin = b.asin
    LEFT JOIN product_returns_daily r ON s.report_date = r.report_date AND s.client_name = r.client_name AND s.country_name = r.country_name AND s.asin = r.asin
    LEFT JOIN sales_velocity_30d v ON s.report_date = v.report_date AND s.client_name = v.client_name AND s.country_name = v.country_name AND s.asin = v.asin AND s.product_name = v.product_name
    LEFT JOIN product_stock_daily k ON s.report_date = k.report_date AND s.client_name = k.client_name AND s.country_name = k.country_name AND s.asin = k.asin AND s.product_name = k.product_name)
)
SELECT * FROM product_daily
