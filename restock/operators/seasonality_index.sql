WITH
-- include: _sales_lines
m AS (
  SELECT item, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(coalesce(quantity, 0.0)) AS q
  FROM valid_sales WHERE item IS NOT NULL GROUP BY ALL
),
span AS (SELECT item, min(month) AS first, max(month) AS last FROM m GROUP BY item),
grid AS (
  SELECT s.item, CAST(g.month AS DATE) AS month
  FROM span s, generate_series(CAST(s.first AS TIMESTAMP), CAST(s.last AS TIMESTAMP), INTERVAL 1 MONTH) AS g(month)
),
series AS (SELECT g.item, g.month, coalesce(m.q, 0.0) AS q FROM grid g LEFT JOIN m USING (item, month)),
ok AS (SELECT item, avg(q) AS overall FROM series GROUP BY item HAVING count(*) >= 24)
SELECT s.item, CAST(month(s.month) AS INTEGER) AS month_of_year, count(*) AS months,
       CASE WHEN o.overall <> 0 THEN avg(s.q) / o.overall END AS index
FROM series s JOIN ok o USING (item) GROUP BY s.item, month(s.month), o.overall
