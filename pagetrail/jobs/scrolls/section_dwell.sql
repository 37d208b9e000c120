WITH held AS (
    SELECT *, lead(epoch_us(ts)) OVER (PARTITION BY visitor_id, visit_id ORDER BY seq)
              - epoch_us(ts) AS gap
    FROM states
)
SELECT s.layout_id, section_ord, section_id,
       sum(if(gap <= 1800000000, gap, 0))::BIGINT AS dwell_us,
       count(DISTINCT (visitor_id, visit_id)) FILTER (event_id IS NOT NULL) AS visits
FROM spans s LEFT JOIN held e ON e.layout_id = s.layout_id AND position > lo AND position <= hi
GROUP BY ALL
