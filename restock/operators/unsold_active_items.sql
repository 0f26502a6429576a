WITH
-- include: _sales_lines
-- include: _item_entries
done AS (SELECT 1)
SELECT item, item_name, stock FROM plan_items WHERE item NOT IN (SELECT item FROM monthly)
