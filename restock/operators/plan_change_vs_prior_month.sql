WITH
-- include: _sales_lines
-- include: _item_entries
-- include: _metrics
prior_window AS (
  SELECT start_date - INTERVAL 1 MONTH AS start_date, end_date - INTERVAL 1 MONTH AS end_date FROM report_window
),
prior_monthly AS (
  SELECT s.item, CAST(date_trunc('month', s.invoice_date) AS DATE) AS month, coalesce(sum(s.quantity), 0.0) AS quantity
  FROM valid_sales s, prior_window w
  WHERE s.item IS NOT NULL AND s.invoice_date BETWEEN w.start_date AND w.end_date GROUP BY ALL
),
ptot AS (SELECT item, sum(quantity) AS q, count(*) FILTER (WHERE quantity > 0) AS am FROM prior_monthly GROUP BY item),
prior AS (
  SELECT p.item, p.item_name, p.stock,
         CAST(CASE WHEN coalesce(t.am, 0) = 0 THEN 0
                   ELSE round_even(CAST(trunc(coalesce(t.q, 0.0)) AS BIGINT) / t.am, 0) END AS BIGINT) AS avg_per_month
  FROM plan_items p LEFT JOIN ptot t USING (item)
)
SELECT m.item, m.item_name, m.stock, p.avg_per_month AS prior_avg_per_month, m.avg_per_month AS current_avg_per_month,
       3 * p.avg_per_month AS prior_reorder_qty, m.reorder_qty AS current_reorder_qty,
       m.reorder_qty - 3 * p.avg_per_month AS reorder_change
FROM metrics m JOIN prior p ON p.item = m.item AND p.item_name = m.item_name AND p.stock = m.stock
