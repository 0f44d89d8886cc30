SELECT * FROM typed_menu WHERE price IS NOT NULL AND cost IS NOT NULL AND item_name <> ''
