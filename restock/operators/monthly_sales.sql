WITH
-- include: _sales_lines
done AS (SELECT 1)
SELECT item, month, quantity FROM monthly ORDER BY month, item
