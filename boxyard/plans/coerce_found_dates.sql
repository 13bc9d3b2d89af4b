-- Registration date text parsed when it is a real date written yyyy-MM-dd.
WITH r AS (SELECT DISTINCT seq, found_date FROM box_batch),
p AS (SELECT seq, found_date, CASE WHEN regexp_full_match(found_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(found_date, '%Y-%m-%d')::DATE END AS found_date_parsed FROM r)
SELECT seq, found_date, found_date_parsed, found_date_parsed IS NOT NULL AS valid FROM p
