WITH
-- include: _item_entries
done AS (SELECT 1)
SELECT * FROM entries
