SELECT *, scrolls / max(scrolls) OVER (PARTITION BY layout_id) AS heat
FROM (
    SELECT layout_id, floor(greatest(y, 0) / 100)::BIGINT * 100 AS strip_top,
           count(*) AS scrolls, count(DISTINCT visitor_id) AS visitors
    FROM scroll_steps WHERE layout_id IS NOT NULL AND isfinite(y) GROUP BY ALL
)
