WITH facts AS (
    SELECT visitor_id, visit_id, min(ts) AS started_at, max(ts) AS ended_at,
           first(layout_id ORDER BY seq) AS layout_id, count(*) AS events,
           count(*) FILTER (action = 'scroll') AS scrolls,
           count(*) FILTER (action = 'theme_toggle') AS theme_toggles,
           count(*) FILTER (action IN ('service_open', 'portfolio_open')) AS dialog_opens,
           max(y) FILTER (action = 'scroll') AS deepest_y
    FROM steps GROUP BY visitor_id, visit_id
)
SELECT visitor_id, visit_id, started_at, ended_at, page_id, events, scrolls, theme_toggles,
       dialog_opens, deepest_y,
       (SELECT count(DISTINCT section_id) FROM hits h
        WHERE h.visitor_id = f.visitor_id AND h.visit_id = f.visit_id) AS sections_seen
FROM facts f LEFT JOIN layouts USING (layout_id)
