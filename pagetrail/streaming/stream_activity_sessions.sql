WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY visitor_id ORDER BY seq) AS gap
    FROM steps WHERE NOT late
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY visitor_id ORDER BY seq) AS n
    FROM gaps
)
SELECT visitor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(DISTINCT visit_id) AS visits,
       count(*) FILTER (action = 'theme_toggle') AS theme_toggles
FROM numbered GROUP BY visitor_id, n
