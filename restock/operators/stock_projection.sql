WITH
-- include: _sales_lines
-- include: _item_entries
-- include: _metrics
-- include: _current_orders
rows AS (
  SELECT m.*, CAST(i AS INTEGER) AS month_index,
         CAST(date_trunc('month', w.end_date) + i * INTERVAL 1 MONTH AS DATE) AS month
  FROM metrics m, report_window w, range(1, 7) AS t(i)
)
SELECT r.item, r.item_name, r.stock, r.month_index, r.month,
       coalesce((SELECT sum(e.quantity) FROM eta_calendar e
                 WHERE e.item = r.item AND e.eta_month IS NOT NULL AND e.eta_month <= r.month), 0.0) AS arrivals,
       r.stock + coalesce((SELECT sum(e.quantity) FROM eta_calendar e
                 WHERE e.item = r.item AND e.eta_month IS NOT NULL AND e.eta_month <= r.month), 0.0)
         - r.month_index * r.avg_per_month AS projected_stock
FROM rows r
