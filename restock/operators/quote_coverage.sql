WITH
-- include: _sales_lines
-- include: _item_entries
-- include: _metrics
-- include: _current_orders
body AS (SELECT *, CASE WHEN c4 IS NULL THEN c1 ELSE c0 END AS cand FROM quote_grid WHERE row_no > 11),
f AS (
  SELECT *, last_value(cand IGNORE NULLS) OVER (
    PARTITION BY report_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qitem
  FROM body
),
q AS (
  SELECT qitem AS item,
    c7 || chr(10) || ' Ordr Dt:' || c9 || chr(10) || ' ETA:' || c6 || chr(10) || ' ETD:' || c8 || chr(10) ||
    ' Cont. Size' || c10 AS quote_label,
    CASE WHEN regexp_full_match(c4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(trunc(CAST(c4 AS DOUBLE)) AS BIGINT) END AS quantity
  FROM f WHERE c5 IS NOT NULL
),
labels AS (
  SELECT item, count(DISTINCT quote_label) AS n FROM q
  WHERE item IS NOT NULL AND quote_label IS NOT NULL AND quantity IS NOT NULL GROUP BY item
)
SELECT m.item, m.item_name, m.stock, m.reorder_qty, coalesce(l.n, 0) AS quote_labels,
       coalesce(i.open_quantity, 0.0) AS open_quantity,
       m.reorder_qty > m.stock + coalesce(i.open_quantity, 0.0) AND coalesce(l.n, 0) = 0 AS needs_buy
FROM metrics m LEFT JOIN labels l USING (item) LEFT JOIN incoming i USING (item)
