-- Each archived order's distinct item names, with the number of baskets that hold the name.
SELECT *, count(*) OVER (PARTITION BY item_name) AS holders
FROM (SELECT DISTINCT order_id, item_name FROM {first_order_lines} WHERE item_name IS NOT NULL)
