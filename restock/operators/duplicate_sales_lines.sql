WITH raw AS (
  SELECT 'history' AS source, invoice_no, customer, item, description, quantity, unit_price, amount,
         invoice_date AS history_date, CAST(NULL AS TIMESTAMP) AS recent_date, salesperson, posted_at
  FROM invoice_history
  UNION ALL
  SELECT 'recent', invoice_no, customer, item, description, quantity, unit_price, amount,
         CAST(NULL AS VARCHAR), invoice_date, salesperson, posted_at
  FROM invoice_recent
)
SELECT *, count(*) AS copies FROM raw GROUP BY ALL HAVING count(*) > 1
