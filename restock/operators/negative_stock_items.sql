WITH
-- include: _item_entries
done AS (SELECT 1)
SELECT number, min(on_hand) AS min_on_hand, count(*) FILTER (WHERE on_hand < 0) AS negative_entries,
       bool_or(coalesce(is_active, false)) AS is_active
FROM entries GROUP BY number HAVING count(*) FILTER (WHERE on_hand < 0) > 0
