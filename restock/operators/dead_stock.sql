WITH
-- include: _sales_lines
-- include: _item_entries
-- include: _metrics
per AS (
  SELECT s.item, max(s.invoice_date) AS last_sale_date,
         count(*) FILTER (WHERE s.invoice_date > w.end_date - INTERVAL 12 MONTH) AS recent
  FROM valid_sales s, report_window w
  WHERE s.quantity > 0 AND s.invoice_date <= w.end_date GROUP BY s.item
)
SELECT m.item, m.item_name, m.stock, p.last_sale_date
FROM metrics m LEFT JOIN per p USING (item)
WHERE m.stock > 0 AND coalesce(p.recent, 0) = 0
