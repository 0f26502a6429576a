WITH
-- include: _item_entries
done AS (SELECT 1)
SELECT DISTINCT number, bale_text FROM entries WHERE regexp_matches(bale_text, '[a-zA-Z]')
