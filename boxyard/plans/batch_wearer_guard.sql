-- Batch rows whose wearer wears a box already, in the table or on an earlier seq.
WITH b AS (SELECT * FROM box_batch QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1)
SELECT seq, wearer, CASE WHEN wearer IN (SELECT wearer FROM box WHERE wearer IS NOT NULL) THEN 'in_table'
                         ELSE 'in_batch' END AS reason
FROM b WHERE wearer IS NOT NULL AND (
  wearer IN (SELECT wearer FROM box WHERE wearer IS NOT NULL)
  OR EXISTS (SELECT 1 FROM b b2 WHERE b2.wearer = b.wearer AND b2.seq < b.seq))
