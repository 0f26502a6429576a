WITH
-- include: _sales_lines
-- include: _item_entries
-- include: _metrics
done AS (SELECT 1)
SELECT item, item_name, stock, avg_per_month, months_supply, 1.0 * avg_per_month - stock AS shortfall
FROM metrics WHERE avg_per_month > 0 AND stock < 1.0 * avg_per_month
