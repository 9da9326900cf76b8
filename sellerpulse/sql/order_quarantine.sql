-- Reference statement for the job of the same name (DuckDB).
WITH order_quarantine AS (
  SELECT shard, amazon_order_id, asin, sku, load_ms, load_batch_id, reason FROM (
    SELECT *, CASE WHEN purchase_date IS NULL THEN 'no_purchase_date' WHEN sales_channel IS NULL THEN 'no_sales_channel'
      WHEN order_status IS NULL OR order_status NOT IN ('Shipped','Shipping','Pending','Cancelled','Unshipped') THEN 'unknown_status'
      WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity' WHEN currency IS NULL THEN 'no_currency' END AS reason
    FROM order_report WHERE NOT contains(lower(shard), 'audit')) WHERE reason IS NOT NULL
)
SELECT * FROM order_quarantine
