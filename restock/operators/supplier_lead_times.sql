WITH body AS (
  SELECT *, CASE WHEN c4 IS NULL THEN c1 ELSE c0 END AS cand FROM quote_grid WHERE row_no > 11
),
f AS (
  SELECT *, last_value(cand IGNORE NULLS) OVER (
    PARTITION BY report_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS item
  FROM body
),
d AS (
  SELECT c1 AS supplier, c10 AS ship_via,
    CASE WHEN regexp_full_match(c3, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(c3, '%d/%m/%Y') AS DATE) END AS quoted,
    CASE WHEN regexp_full_match(c6, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(c6, '%d/%m/%Y') AS DATE) END AS promised
  FROM f WHERE c5 IS NOT NULL
),
l AS (SELECT supplier, ship_via, CAST(promised - quoted AS INTEGER) AS lead_days FROM d
      WHERE supplier IS NOT NULL AND quoted IS NOT NULL AND promised IS NOT NULL)
SELECT supplier, ship_via, count(*) AS quotes, avg(lead_days) AS mean_lead_days,
       min(lead_days) AS min_lead_days, max(lead_days) AS max_lead_days
FROM l GROUP BY ALL
