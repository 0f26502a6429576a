WITH
-- include: _sales_lines
-- include: _item_entries
-- include: _metrics
-- include: _current_orders
done AS (SELECT 1)
SELECT m.item, m.item_name, m.stock, m.reorder_qty, coalesce(i.open_quantity, 0.0) AS incoming,
       greatest(m.reorder_qty - m.stock - coalesce(i.open_quantity, 0.0), 0.0) + 0.0 AS net_reorder
FROM metrics m LEFT JOIN incoming i USING (item)
