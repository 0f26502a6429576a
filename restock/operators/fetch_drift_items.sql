WITH
-- include: _item_entries
once AS (
  SELECT number, sort_order FROM entries GROUP BY number, sort_order HAVING count(*) = 1
),
a AS (SELECT e.* FROM entries e JOIN once o USING (number, sort_order) WHERE e.sort_order = 'asc'),
d AS (SELECT e.* FROM entries e JOIN once o USING (number, sort_order) WHERE e.sort_order = 'desc'),
j AS (
  SELECT a.number,
    list_sort(list_filter([
      CASE WHEN a.uid IS DISTINCT FROM d.uid THEN 'UID' END,
      CASE WHEN a.name IS DISTINCT FROM d.name THEN 'Name' END,
      CASE WHEN a.is_active IS DISTINCT FROM d.is_active THEN 'IsActive' END,
      CASE WHEN a.on_hand IS DISTINCT FROM d.on_hand THEN 'QuantityOnHand' END,
      CASE WHEN a.committed IS DISTINCT FROM d.committed THEN 'QuantityCommitted' END,
      CASE WHEN a.on_order IS DISTINCT FROM d.on_order THEN 'QuantityOnOrder' END,
      CASE WHEN a.available IS DISTINCT FROM d.available THEN 'QuantityAvailable' END,
      CASE WHEN a.bin_present IS DISTINCT FROM d.bin_present
             OR (a.bin_present AND a.bin_loc IS DISTINCT FROM d.bin_loc) THEN 'CustomField1' END,
      CASE WHEN a.barcode_present IS DISTINCT FROM d.barcode_present
             OR (a.barcode_present AND a.barcode IS DISTINCT FROM d.barcode) THEN 'CustomField2' END,
      CASE WHEN a.bale_present IS DISTINCT FROM d.bale_present
             OR (a.bale_present AND a.bale_text IS DISTINCT FROM d.bale_text) THEN 'CustomField3' END,
      CASE WHEN a.price_present IS DISTINCT FROM d.price_present
             OR (a.price_present AND a.price_text IS DISTINCT FROM d.price_text) THEN 'CustomList2' END
    ], lambda x: x IS NOT NULL)) AS changed_fields,
    a.on_hand AS asc_on_hand, d.on_hand AS desc_on_hand, a.available AS asc_available, d.available AS desc_available
  FROM a JOIN d USING (number)
)
SELECT * FROM j WHERE len(changed_fields) > 0
