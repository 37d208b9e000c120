WITH audiences AS (
    SELECT layout_id, count(DISTINCT (visitor_id, visit_id)) AS n FROM logged GROUP BY layout_id
),
counts AS (
    SELECT layout_id, section_ord, count(DISTINCT (visitor_id, visit_id)) AS inside,
           count(*) FILTER (
               seq IN (SELECT max(seq) FROM scroll_steps GROUP BY visitor_id, visit_id)) AS ended
    FROM hits GROUP BY layout_id, section_ord
)
SELECT layout_id, section_ord, coalesce(n, 0) AS layout_visits, coalesce(inside, 0) AS reached,
       coalesce(ended, 0) AS exits, coalesce(inside, 0) / n AS reach_share
FROM spans LEFT JOIN audiences USING (layout_id) LEFT JOIN counts USING (layout_id, section_ord)
