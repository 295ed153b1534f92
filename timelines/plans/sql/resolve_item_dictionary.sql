-- One feature name per chart item id: the name on the id's highest line wins.
SELECT item_id,
       arg_max(name, line_no) AS name,
       CAST(count(*) AS INTEGER) AS n_lines
FROM item_dictionary
WHERE links_to = 'chartevents'
GROUP BY item_id
