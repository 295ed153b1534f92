-- Stay-days holding all of the k best-covered items, k = 0..99.
WITH d AS (SELECT DISTINCT stay_id, CAST(chart_time AS DATE) AS day, item_id FROM chart_events),
cov AS (SELECT item_id, count(*) AS n FROM d GROUP BY item_id),
rk AS (SELECT item_id, row_number() OVER (ORDER BY n DESC, item_id) AS r FROM cov),
days AS (SELECT DISTINCT stay_id, day FROM d),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(0, 100) t(k)),
hits AS (
  SELECT ks.k, d.stay_id, d.day
  FROM ks JOIN rk ON rk.r <= ks.k JOIN d ON d.item_id = rk.item_id
  GROUP BY ks.k, d.stay_id, d.day HAVING count(*) = ks.k)
SELECT ks.k,
       CASE WHEN ks.k = 0 THEN (SELECT count(*) FROM days)
            ELSE (SELECT count(*) FROM hits h WHERE h.k = ks.k) END AS n_days
FROM ks
