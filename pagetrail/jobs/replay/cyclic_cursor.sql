WITH RECURSIVE clicks AS MATERIALIZED (
    SELECT event_id, visitor_id, visit_id, coalesce(slides, 3) AS slides,
           CASE action WHEN 'slide_next' THEN 1 WHEN 'slide_prev' THEN -1 ELSE 0 END AS step,
           CASE action WHEN 'slide_goto' THEN target END AS jump,
           row_number() OVER (PARTITION BY visitor_id, visit_id ORDER BY seq) AS place
    FROM steps LEFT JOIN slide_counts USING (layout_id)
    WHERE action IN ('slide_next', 'slide_prev', 'slide_goto')
),
turns (event_id, visitor_id, visit_id, from_slide, to_slide, place) AS (
    SELECT event_id, visitor_id, visit_id, 0::BIGINT, 0::BIGINT, 0::BIGINT
    FROM clicks WHERE place = 1
    UNION ALL
    SELECT c.event_id, c.visitor_id, c.visit_id, t.to_slide,
           (coalesce(jump, t.to_slide + step) % slides + slides) % slides, c.place
    FROM turns t JOIN clicks c
        ON c.visitor_id = t.visitor_id AND c.visit_id = t.visit_id AND c.place = t.place + 1
)
SELECT * EXCLUDE (place) FROM turns WHERE place > 0
