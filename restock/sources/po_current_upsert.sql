SELECT uid, doc_id, fetched_at, number, comment, promised_date, journal_memo, shipping_method, status, lines
FROM po_documents
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at DESC, doc_id DESC) = 1
