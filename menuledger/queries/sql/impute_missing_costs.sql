SELECT
    menu_row_id, site_id, item_name, category, price::DOUBLE AS sell_price, rate::DOUBLE AS cost_rate,
    round_even(price * rate, 2)::DOUBLE AS cost_per_unit,
    round_even(price - round_even(price * rate, 2)::DECIMAL(38, 6), 2)::DOUBLE AS gp_per_unit
FROM typed_menu
LEFT JOIN (
    VALUES ('Mains', 0.32), ('Starters', 0.28), ('Desserts', 0.25), ('Drinks', 0.20)
) AS rates (category, rate) USING (category)
WHERE item_name <> '' AND price IS NOT NULL AND cost IS NULL
