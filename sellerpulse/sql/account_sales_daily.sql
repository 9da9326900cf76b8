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
)
SELECT * FROM account_sales_daily
