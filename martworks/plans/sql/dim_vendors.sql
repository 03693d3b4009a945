SELECT CAST(vendor_id AS BIGINT) AS vendor_id, vendor_name
FROM (VALUES (1, 'Creative Mobile Technologies, LLC'), (2, 'Curb Mobility, LLC'), (3, 'Myle Technologies Inc'))
  AS t(vendor_id, vendor_name)
