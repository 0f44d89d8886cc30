SELECT
    site_id,
    count(*) FILTER (kind = 'risk') AS risks,
    count(*) FILTER (kind = 'opportunity') AS opportunities,
    sum(if(kind = 'opportunity', impact_low, 0)) AS uplift_low,
    sum(if(kind = 'opportunity', impact_high, 0)) AS uplift_high,
    total_gp_after_waste AS baseline_gp,
    total_gp_after_waste + uplift_low AS conservative_gp,
    total_gp_after_waste + (uplift_low + uplift_high) / 2 AS target_gp,
    total_gp_after_waste + uplift_high AS optimistic_gp,
    days_of_data,
    score AS reliability
FROM topline_summary JOIN reliability_score USING (site_id) LEFT JOIN insights USING (site_id)
GROUP BY site_id, total_gp_after_waste, days_of_data, score
