-- Reference statement for the job of the same name (DuckDB).
WITH flatten_catalog_images AS (
  SELECT client_name, marketplaceName, asin, load_ms, load_batch_id, CAST(outer_pos AS INTEGER) AS outer_pos,
         CAST(inner_pos - 1 AS INTEGER) AS inner_pos, img.variant AS variant, img.link AS link, img.height AS height, img.width AS width
  FROM (
    SELECT client_name, marketplaceName, asin, load_ms, load_batch_id, outer_pos,
           unnest(generate_series(1, len(o.images))) AS inner_pos, unnest(o.images) AS img
    FROM (
      SELECT split_part(shard, '_', 1) AS client_name, marketplaceName, ReferenceASIN AS asin, load_ms, load_batch_id,
             unnest(generate_series(0, len(images) - 1)) AS outer_pos, unnest(images) AS o
      FROM catalog_report WHERE NOT contains(lower(shard), 'audit') AND len(images) > 0)
    WHERE len(o.images) > 0)
)
SELECT * FROM flatten_catalog_images
