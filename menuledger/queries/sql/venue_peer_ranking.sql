SELECT
    site_id, venue_type, avg_gp_pct_after_waste AS margin, total_waste_cost / total_revenue AS waste_rate,
    count(*) OVER (PARTITION BY venue_type) AS peer_count,
    rank() OVER (PARTITION BY venue_type ORDER BY round(margin, 12) DESC) AS peer_rank,
    median(margin) OVER (PARTITION BY venue_type) AS peer_median_margin,
    greatest((peer_median_margin - margin) * total_revenue, 0) AS shortfall
FROM venues JOIN topline_summary USING (site_id) WHERE total_revenue > 0
