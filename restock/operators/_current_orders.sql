-- Current version of each order and the open transaction lines with an item.
cur AS (
  SELECT * FROM po_documents
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at DESC, doc_id DESC) = 1
),
open_lines AS (
  SELECT c.uid, c.promised_date, c.shipping_method, c.line.Item.Number AS item, c.line.BillQuantity AS quantity,
         CASE WHEN regexp_full_match(substr(c.promised_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(c.promised_date, 1, 10), '%Y-%m-%d') AS DATE) END AS eta
  FROM (SELECT *, unnest(lines) AS line FROM cur WHERE status = 'Open') c
  WHERE c.line.Type = 'Transaction' AND c.line.Item.Number IS NOT NULL
),
incoming AS (
  SELECT item, sum(coalesce(quantity, 0.0)) AS open_quantity, count(DISTINCT uid) AS orders, min(eta) AS next_eta
  FROM open_lines GROUP BY item
),
eta_calendar AS (
  SELECT item, CAST(date_trunc('month', eta) AS DATE) AS eta_month, sum(coalesce(quantity, 0.0)) AS quantity,
         count(*) AS lines
  FROM open_lines GROUP BY ALL
),
