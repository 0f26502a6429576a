WITH body AS (
  SELECT *, CASE WHEN c4 IS NULL THEN c1 ELSE c0 END AS cand FROM quote_grid WHERE row_no > 11
),
f AS (
  SELECT *, last_value(cand IGNORE NULLS) OVER (
    PARTITION BY report_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS item
  FROM body
)
SELECT report_id, row_no, item,
  c7 || chr(10) || ' Ordr Dt:' || c9 || chr(10) || ' ETA:' || c6 || chr(10) || ' ETD:' || c8 || chr(10) ||
  ' Cont. Size' || c10 AS quote_label,
  CASE WHEN regexp_full_match(c4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       THEN CAST(trunc(CAST(c4 AS DOUBLE)) AS BIGINT) END AS quantity
FROM f WHERE c5 IS NOT NULL
