-- Seqs that arrived after some larger seq, with the lag in microseconds.
WITH f AS (SELECT seq, min(received_at) AS received_at FROM box_batch GROUP BY seq),
l AS (SELECT seq, received_at, min(received_at) OVER (ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM f)
SELECT seq, received_at, epoch_us(received_at) - epoch_us(later) AS lag_us FROM l WHERE later < received_at
