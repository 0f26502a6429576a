WITH
-- include: _item_entries
nums AS (SELECT DISTINCT number FROM entries WHERE starts_with(number, '23-')),
f AS (SELECT 'first' AS "end", row_number() OVER (ORDER BY number ASC) AS rank, number FROM nums),
l AS (SELECT 'last' AS "end", row_number() OVER (ORDER BY number DESC) AS rank, number FROM nums)
SELECT * FROM f WHERE rank <= 1000 UNION ALL SELECT * FROM l WHERE rank <= 1000
