-- Lists count from 1: entry i + 1 is about a venue's first i days.
WITH RECURSIVE trading_days AS (
    SELECT site_id, order_time::DATE AS day, count(*) AS line_count FROM typed_lines
    WHERE qty > 0 AND received_at::DATE - order_time::DATE BETWEEN -1 AND 365 GROUP BY ALL
),
calendar AS (
    SELECT
        site_id, day, coalesce(line_count, 0) AS counted, avg(counted) OVER (PARTITION BY site_id, isodow(day)) AS usual
    FROM (
        SELECT site_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM trading_days GROUP BY site_id
    ) LEFT JOIN trading_days USING (site_id, day)
),
running AS (
    SELECT
        *, row_number() OVER so_far AS place, count(*) OVER (PARTITION BY site_id) AS n,
        sum(counted) OVER so_far AS all_counted, sum(usual) OVER so_far AS all_usual
    FROM calendar WINDOW so_far AS (PARTITION BY site_id ORDER BY day)
),
periods AS MATERIALIZED (
    SELECT
        site_id, a.place AS first_place, b.place AS last_place, a.day AS start_date, b.day AS end_date,
        (b.all_counted - a.all_counted + a.counted)::BIGINT AS line_count,
        b.all_usual - a.all_usual + a.usual AS usual_lines,
        line_count * ln(greatest(line_count, 1) / usual_lines) - 4 * ln(a.n) AS score
    FROM running AS a JOIN running AS b USING (site_id) WHERE b.place - a.place + 1 >= least(7, a.n)
),
endings AS MATERIALIZED (
    SELECT site_id, last_place, list(score ORDER BY first_place) AS scores FROM periods GROUP BY ALL
),
forward AS (
    SELECT site_id, min(last_place) AS last_place, list_resize([0::DOUBLE], min(last_place), '-inf'::DOUBLE) AS best
    FROM endings GROUP BY site_id
    UNION ALL
    SELECT
        site_id, last_place + 1, list_append(best, list_max([best[i] + scores[i] FOR i IN range(1, len(scores) + 1)]))
    FROM forward JOIN endings USING (site_id, last_place)
),
solved AS MATERIALIZED (SELECT site_id, arg_max(best, last_place) AS best FROM forward GROUP BY site_id),
backward AS (
    SELECT site_id, len(best) AS first_place, NULL::BIGINT AS last_place, best[-1] - 1e-6 AS needed FROM solved
    UNION ALL
    SELECT p.site_id, min(p.first_place), p.last_place, arg_min(needed - score, p.first_place)
    FROM backward AS later JOIN solved USING (site_id) JOIN periods AS p USING (site_id)
    WHERE p.last_place = later.first_place - 1 AND best[p.first_place] + score >= needed
    GROUP BY p.site_id, p.last_place
)
SELECT
    site_id, start_date, end_date, line_count, usual_lines, line_count / usual_lines AS level,
    level < 0.1 - $TINY AS is_outage
FROM backward JOIN periods USING (site_id, first_place, last_place)
