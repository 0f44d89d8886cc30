WITH held AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY site_id, item_name) AS with_item,
        count(DISTINCT order_id) OVER (PARTITION BY site_id) AS at_site
    FROM (SELECT DISTINCT site_id, order_id, item_name FROM sales WHERE order_id IS NOT NULL)
    JOIN (SELECT site_id, item_name, menu_class FROM items) USING (site_id, item_name)
)
SELECT
    site_id, a.item_name, b.item_name AS partner_name,
    count(*) AS pair_orders, a.with_item AS item_orders, b.with_item AS partner_orders, a.at_site AS site_orders,
    pair_orders / item_orders AS confidence, confidence * site_orders / partner_orders AS lift,
    a.menu_class AS item_class, b.menu_class AS partner_class
FROM held AS a JOIN held AS b USING (site_id, order_id)
WHERE a.item_name <> b.item_name
GROUP BY 1, 2, 3, 5, 6, 7, 10, 11 HAVING pair_orders >= 2
