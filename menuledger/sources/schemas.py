"""Schemas of the raw tables. Amounts and timestamps from CSV remain strings until an operator parses them."""

SCHEMAS = {
    "venues": "site_id bigint, venue_name string, venue_type string, currency string",
    "menu_rows": (
        "menu_row_id bigint, site_id bigint, item_name string, category string, sell_price string, cost_per_unit string"
    ),
    "order_lines": (
        "line_id bigint, site_id bigint, order_id bigint, order_datetime string, item_name string, qty string,"
        " staff_id bigint, received_at timestamp_ntz"
    ),
    "waste_log": "waste_id bigint, site_id bigint, waste_date date, item_name string, waste_qty string",
    "staff_roster": "staff_id bigint, site_id bigint, staff_name string, staff_role string, hourly_rate double",
    "bookings": (
        "booking_id bigint, site_id bigint, booking_datetime timestamp_ntz, covers bigint, booking_source string,"
        " status string"
    ),
    "pos_export": (
        "pos_row_id bigint, site_id bigint, order_ref string, customer_ref string, category string, item string,"
        " price string, quantity string, order_total string, order_date string, payment_method string"
    ),
    "menu_changes": (
        "change_id bigint, site_id bigint, change_type string, item_name string, category string, sell_price string,"
        " cost_per_unit string, effective_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "item_labels": (
        "label_id bigint, site_id bigint, item_name string, tags array<string>, expected_quadrant string,"
        " is_opportunity boolean, is_risk boolean"
    ),
    "landing_files": "file_id bigint, site_id bigint, file_kind string, file_name string, file_bytes binary",
}

# The site assigned to rows when an export has no site_id, as is typical of single-venue exports.
DEFAULT_SITE_ID = 1
