-- Flat item entries of all pages and the stock list / plan items derived from them.
entries AS (
  SELECT p.page_id, p.fetched_at, p.sort_order, e.UID AS uid, e.Number AS number, e.Name AS name,
         e.IsActive AS is_active, e.QuantityOnHand AS on_hand, e.QuantityCommitted AS committed,
         e.QuantityOnOrder AS on_order, e.QuantityAvailable AS available,
         e.CustomField1.Value AS bin_loc, e.CustomField2.Value AS barcode,
         e.CustomField3.Value AS bale_text, e.CustomList2.Value AS price_text,
         e.CustomField1 IS NOT NULL AS bin_present, e.CustomField2 IS NOT NULL AS barcode_present,
         e.CustomField3 IS NOT NULL AS bale_present, e.CustomList2 IS NOT NULL AS price_present
  FROM item_pages p, unnest(p.items) AS t(e)
),
priced AS (
  SELECT DISTINCT uid, number AS item, name AS item_name, on_hand AS stock, committed, on_order, available,
    CASE WHEN NOT bin_present THEN '' ELSE coalesce(bin_loc, 'None') END AS bin_loc,
    CASE WHEN NOT barcode_present THEN '' ELSE barcode END AS barcode,
    CASE WHEN NOT price_present THEN 0.0
         WHEN regexp_extract(price_text, '(0|\d{1,5}[.]?\d{1,5})', 1) = '' THEN NULL
         ELSE CAST(regexp_extract(price_text, '(0|\d{1,5}[.]?\d{1,5})', 1) AS DOUBLE) END AS wholesale_price,
    CASE WHEN NOT bale_present THEN '' ELSE bale_text END AS bale
  FROM entries
  WHERE is_active AND starts_with(number, '23-') AND NOT starts_with(number, '23-X')
),
stock AS (
  SELECT item, item_name, stock, committed, on_order, available, bin_loc, barcode, wholesale_price, bale,
         CAST(printf('%.2f', wholesale_price * 0.75) AS DOUBLE) AS bale_price
  FROM priced
),
plan_items AS (
  SELECT DISTINCT item, item_name, stock FROM stock
  WHERE item_name IS NOT NULL AND starts_with(item, '23-')
    AND NOT (starts_with(item, '23-X') OR starts_with(item, '23-x') OR starts_with(item, 'x'))
),
