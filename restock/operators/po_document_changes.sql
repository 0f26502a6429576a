WITH v AS (
  SELECT uid, number, doc_id, fetched_at, promised_date, status, lines,
         coalesce(list_sum(list_transform(list_filter(lines, lambda l: l.Type = 'Transaction'),
                                          lambda l: coalesce(l.BillQuantity, 0.0))), 0.0) AS units
  FROM po_documents
),
p AS (
  SELECT *, lag(doc_id) OVER w AS prev_doc_id, lag(promised_date) OVER w AS prev_eta,
         lag(status) OVER w AS prev_status, lag(lines) OVER w AS prev_lines, lag(units) OVER w AS prev_units
  FROM v WINDOW w AS (PARTITION BY uid ORDER BY fetched_at, doc_id)
)
SELECT uid, number, prev_doc_id AS from_doc_id, doc_id AS to_doc_id,
       promised_date IS DISTINCT FROM prev_eta AS eta_changed, prev_status AS status_from, status AS status_to,
       units - prev_units AS quantity_delta, lines IS DISTINCT FROM prev_lines AS lines_changed
FROM p WHERE prev_doc_id IS NOT NULL
