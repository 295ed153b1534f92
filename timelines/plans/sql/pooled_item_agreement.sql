-- Continues build_cohort after its named measurements (clean): each item's median beside that of the feature's other items.
m AS (SELECT c.feature, e.item_id, c.value_num FROM clean c JOIN e ON e.row_id = c.row_id WHERE c.value_num IS NOT NULL),
own AS (SELECT feature, item_id, count(*) AS n_values, median(value_num) AS median FROM m GROUP BY feature, item_id),
others AS (
  SELECT o.feature, o.item_id, median(m.value_num) AS others_median
  FROM own o JOIN m ON m.feature = o.feature AND m.item_id <> o.item_id GROUP BY o.feature, o.item_id)
SELECT own.*, others_median, median / nullif(others_median, 0) AS ratio
FROM own LEFT JOIN others ON others.feature = own.feature AND others.item_id = own.item_id
