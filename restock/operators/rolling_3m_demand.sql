WITH
-- include: _sales_lines
firsts AS (SELECT item, min(month) AS first FROM monthly GROUP BY item),
grid AS (
  SELECT f.item, CAST(g.month AS DATE) AS month
  FROM firsts f, report_window w,
       generate_series(CAST(f.first AS TIMESTAMP), date_trunc('month', w.end_date), INTERVAL 1 MONTH) AS g(month)
),
filled AS (SELECT g.item, g.month, coalesce(m.quantity, 0.0) AS quantity FROM grid g LEFT JOIN monthly m USING (item, month))
SELECT item, month, quantity,
       sum(quantity) OVER (PARTITION BY item ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m
FROM filled
