WITH
-- include: _item_entries
p AS (
  SELECT DISTINCT barcode, number FROM entries
  WHERE barcode_present AND barcode IS NOT NULL AND barcode <> '' AND number IS NOT NULL
)
SELECT barcode, list_sort(list(number)) AS numbers, count(*) AS n_numbers
FROM p GROUP BY barcode HAVING count(*) >= 2
