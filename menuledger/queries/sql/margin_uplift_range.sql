SELECT
    site_id, item_name,
    site_margin + 0.05 AS target_margin,
    greatest(target_margin * price * greatest(units_sold, 1) - gp_after_waste, 0) AS uplift,
    0.5 * 0.6 * uplift AS uplift_low,
    1.5 * 0.6 * uplift AS uplift_high
FROM items
