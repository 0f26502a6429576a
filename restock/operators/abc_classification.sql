WITH
-- include: _sales_lines
rev AS (
  SELECT item, sum(coalesce(amount, 0.0)) AS revenue FROM window_lines GROUP BY item HAVING sum(coalesce(amount, 0.0)) > 0
),
r AS (
  SELECT item, revenue, row_number() OVER (ORDER BY revenue DESC, item ASC) AS rank,
         sum(revenue) OVER (ORDER BY revenue DESC, item ASC ROWS UNBOUNDED PRECEDING) / sum(revenue) OVER () AS cum_share
  FROM rev
)
SELECT item, revenue, rank, cum_share,
       CASE WHEN cum_share <= 0.80 OR rank = 1 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
