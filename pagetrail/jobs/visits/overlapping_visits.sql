WITH visits AS (
    SELECT visitor_id, visit_id, min(ts) AS started_at, max(ts) AS ended_at,
           bool_or(action = 'theme_toggle') AS toggles
    FROM interactions GROUP BY ALL
)
SELECT a.visitor_id, a.visit_id, a.started_at, a.ended_at,
       count(*) AS other_visits, count(*) FILTER (b.toggles) AS toggling_visits
FROM visits a JOIN visits b
    ON a.visitor_id = b.visitor_id AND a.visit_id <> b.visit_id
   AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at
GROUP BY ALL
