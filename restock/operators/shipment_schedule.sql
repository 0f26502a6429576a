WITH
-- include: _current_orders
o AS (
  SELECT CASE WHEN regexp_full_match(substr(promised_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(date_trunc('month', try_strptime(substr(promised_date, 1, 10), '%Y-%m-%d')) AS DATE) END AS eta_month,
         shipping_method,
         coalesce(list_sum(list_transform(list_filter(lines, lambda l: l.Type = 'Transaction'),
                                          lambda l: coalesce(l.BillQuantity, 0.0))), 0.0) AS units
  FROM cur WHERE status = 'Open'
)
SELECT eta_month, shipping_method, count(*) AS orders, sum(units) AS units FROM o GROUP BY ALL
