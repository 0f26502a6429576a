WITH
-- include: _item_entries
d AS (SELECT DISTINCT number, price_present, price_text FROM entries),
m AS (
  SELECT *, regexp_extract(price_text, '(0|\d{1,5}[.]?\d{1,5})', 1) AS hit,
         strpos(price_text, regexp_extract(price_text, '(0|\d{1,5}[.]?\d{1,5})', 1)) AS pos
  FROM d
),
s AS (
  SELECT *, CASE WHEN NOT price_present THEN 'absent' WHEN price_text IS NULL THEN 'null_value'
                 WHEN hit = '' THEN 'no_match' ELSE 'parsed' END AS status
  FROM m
)
SELECT number, price_present, price_text,
  CASE WHEN NOT price_present THEN 0.0 WHEN hit = '' OR hit IS NULL THEN NULL ELSE CAST(hit AS DOUBLE) END AS wholesale_price,
  status,
  coalesce(status = 'parsed' AND (
    contains(price_text, '-') OR contains(price_text, ',')
    OR regexp_matches(substr(price_text, 1, pos - 1) || substr(price_text, pos + length(hit)), '[0-9]')
    OR (pos > 1 AND substr(price_text, pos - 1, 1) = '.') OR substr(price_text, pos + length(hit), 1) = '.'), false)
  AS suspicious
FROM s
