WITH
-- include: _sales_lines
done AS (SELECT 1)
SELECT salesperson, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT invoice_no) AS invoices, sum(coalesce(amount, 0.0)) AS amount
FROM window_lines GROUP BY ALL
