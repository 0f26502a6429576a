-- The five plan metrics per plan item (needs monthly and plan_items).
tot AS (SELECT item, sum(quantity) AS q, count(*) FILTER (WHERE quantity > 0) AS am FROM monthly GROUP BY item),
m0 AS (
  SELECT p.item, p.item_name, p.stock, CAST(trunc(coalesce(t.q, 0.0)) AS BIGINT) AS sales,
         CAST(coalesce(t.am, 0) AS BIGINT) AS active_months
  FROM plan_items p LEFT JOIN tot t USING (item)
),
m1 AS (
  SELECT *, CAST(CASE WHEN active_months = 0 THEN 0 ELSE round_even(sales / active_months, 0) END AS BIGINT)
            AS avg_per_month
  FROM m0
),
metrics AS (
  SELECT item, item_name, stock, sales, active_months, avg_per_month,
         CASE WHEN avg_per_month = 0 THEN 0.0 ELSE round_even(stock / avg_per_month, 0) + 0.0 END AS months_supply,
         3 * avg_per_month AS reorder_qty
  FROM m1
),
