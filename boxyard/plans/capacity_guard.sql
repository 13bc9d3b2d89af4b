-- Batch seqs whose position in seq order exceeds the capacity headroom.
WITH h AS (SELECT (SELECT count(*) FROM worker) + (SELECT count(*) FROM box_storage) - (SELECT count(*) FROM box) AS headroom),
s AS (SELECT seq, row_number() OVER (ORDER BY seq) AS pos FROM (SELECT DISTINCT seq FROM box_batch))
SELECT seq, pos > (SELECT headroom FROM h) AS refused FROM s
