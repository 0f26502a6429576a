WITH cur AS (
  SELECT * FROM po_documents
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at DESC, doc_id DESC) = 1
),
l AS (SELECT number, unnest(lines) AS line FROM cur WHERE number IN (SELECT po_number FROM po_watchlist)),
q AS (SELECT number AS po_number, line.Item.Number AS item, coalesce(line.BillQuantity, 0.0) AS q
      FROM l WHERE line.Type = 'Transaction' AND line.Item.Number IS NOT NULL)
SELECT po_number, item, count(*) AS lines, list_sort(list(DISTINCT q)) AS quantities,
       count(DISTINCT q) > 1 AS fans_out, sum(q) AS total_quantity
FROM q GROUP BY ALL HAVING count(*) >= 2
