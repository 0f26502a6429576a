WITH nums AS (SELECT DISTINCT number FROM po_documents),
norm AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(t, '[0-9]+')
                       THEN CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END ELSE t END AS k
  FROM (SELECT upper(regexp_replace(number, '^\s+|\s+$', '', 'g')) AS t FROM nums)
),
missing AS (
  SELECT po_number, count(*) AS entries FROM po_watchlist
  WHERE po_number NOT IN (SELECT number FROM nums WHERE number IS NOT NULL) GROUP BY po_number
),
mk AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]+')
                 THEN CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END ELSE t END AS k
  FROM (SELECT *, upper(regexp_replace(po_number, '^\s+|\s+$', '', 'g')) AS t FROM missing)
)
SELECT po_number, entries, k IN (SELECT k FROM norm) AS near_match FROM mk
