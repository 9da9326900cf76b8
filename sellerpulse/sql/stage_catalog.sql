-- Reference statement for the job of the same name (DuckDB).
WITH stage_catalog AS (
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
)
SELECT * FROM stage_catalog
