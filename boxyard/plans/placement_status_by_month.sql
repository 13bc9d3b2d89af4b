-- Distinct box rows per month of finding, split by worn and stored.
WITH b AS (SELECT DISTINCT * FROM box),
f AS (SELECT date_trunc('month', found_date)::DATE AS month, wearer IS NOT NULL AS worn,
             EXISTS (SELECT 1 FROM box_storage s WHERE s.box_id = b.box_id) AS stored FROM b)
SELECT month, count(*) FILTER (WHERE worn AND NOT stored) AS worn_only,
       count(*) FILTER (WHERE NOT worn AND stored) AS stored_only,
       count(*) FILTER (WHERE worn AND stored) AS both,
       count(*) FILTER (WHERE NOT worn AND NOT stored) AS neither
FROM f GROUP BY month
