-- Valid sales lines of both extracts and the lines inside the report window.
valid_sales AS (
  SELECT 'history' AS source, invoice_no, customer, item, description, quantity, unit_price, amount,
         try_strptime(invoice_date, '%d/%m/%Y') AS invoice_date, salesperson, posted_at
  FROM invoice_history
  WHERE regexp_full_match(invoice_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(invoice_date, '%d/%m/%Y') IS NOT NULL
  UNION ALL
  SELECT 'recent', invoice_no, customer, item, description, quantity, unit_price, amount,
         invoice_date, salesperson, posted_at
  FROM invoice_recent WHERE invoice_date IS NOT NULL
),
window_lines AS (
  SELECT s.* FROM valid_sales s, report_window w
  WHERE s.item IS NOT NULL AND s.invoice_date BETWEEN w.start_date AND w.end_date
),
monthly AS (
  SELECT item, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         coalesce(sum(quantity), 0.0) AS quantity
  FROM window_lines GROUP BY ALL
),
