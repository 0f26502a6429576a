WITH cur AS (
  SELECT * FROM po_documents
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at DESC, doc_id DESC) = 1
),
watched AS (SELECT * FROM cur WHERE number IN (SELECT po_number FROM po_watchlist)),
l AS (SELECT w.*, unnest(w.lines) AS line FROM watched w)
SELECT uid, number AS po_number,
  coalesce(number, 'None') || chr(10) || ' Ordr Dt:' || coalesce(comment, 'None') || chr(10) || ' ETA:' ||
  coalesce(promised_date, 'None') || chr(10) || ' ETD:' || coalesce(journal_memo, 'None') || chr(10) ||
  ' Cont. Size:' || coalesce(shipping_method, 'None') AS po_label,
  line.RowID AS row_id, line.Item.Number AS item, line.BillQuantity AS quantity
FROM l WHERE line.Type = 'Transaction'
