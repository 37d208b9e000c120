WITH turns AS (
    SELECT *, epoch_us(coalesce(
               lead(ts) OVER (PARTITION BY visitor_id, visit_id ORDER BY seq), ended_at))
           - epoch_us(ts) AS gap
    FROM (SELECT *, max(ts) OVER (PARTITION BY visitor_id, visit_id) AS ended_at FROM states)
    WHERE slide <> slide_before
)
SELECT layout_id, slide, count(*) AS arrivals, count(*) FILTER (action = 'slide_goto') AS jumps,
       sum(if(gap <= 1800000000, gap, 0))::BIGINT AS shown_us
FROM turns WHERE layout_id IS NOT NULL GROUP BY ALL
