WITH
-- include: _sales_lines
g AS (
  SELECT invoice_no, customer, item, description, quantity, unit_price, amount, invoice_date, salesperson,
         posted_at, least(count(*) FILTER (WHERE source = 'history'), count(*) FILTER (WHERE source = 'recent')) AS overlap
  FROM valid_sales GROUP BY ALL
)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(overlap) AS overlap_lines,
       sum(coalesce(quantity, 0.0) * overlap) AS overlap_quantity
FROM g WHERE overlap > 0 GROUP BY ALL
