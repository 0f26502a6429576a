WITH
-- include: _current_orders
done AS (SELECT 1)
SELECT * FROM eta_calendar
