WITH
-- include: _sales_lines
-- include: _item_entries
-- include: _metrics
done AS (SELECT 1)
SELECT * FROM metrics
