SELECT menu_row_id, site_id, category, match_type FROM typed_menu
