-- One row per item of each archived order.
SELECT * EXCLUDE (line), line.* FROM (SELECT *, unnest(items) AS line FROM {first_orders})
