WITH
-- include: _sales_lines
per AS (
  SELECT item, customer, sum(coalesce(quantity, 0.0)) AS quantity
  FROM window_lines WHERE customer IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY item ORDER BY quantity DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM r WHERE rank <= 3
