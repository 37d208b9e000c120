WITH turns AS (
    SELECT *, count(*) FILTER (action = 'slide_goto') OVER tour AS jumps
    FROM steps JOIN slide_counts USING (layout_id)
    WHERE action IN ('slide_next', 'slide_prev') OR action = 'slide_goto' AND target IS NOT NULL
    WINDOW tour AS (PARTITION BY visitor_id, visit_id, page_id ORDER BY seq)
),
shown AS (
    SELECT *,
           ((sum(CASE action WHEN 'slide_next' THEN 1 WHEN 'slide_prev' THEN -1 ELSE target END)
               OVER since_jump % slides + slides) % slides)::BIGINT AS slide
    FROM turns
    WINDOW since_jump AS (PARTITION BY visitor_id, visit_id, page_id, jumps ORDER BY seq)
),
progress AS (
    SELECT *, 1 + count(DISTINCT nullif(slide, 0)) OVER tour AS seen
    FROM shown
    WINDOW tour AS (PARTITION BY visitor_id, visit_id, page_id ORDER BY seq)
)
SELECT visitor_id, visit_id, page_id, slides, count(*) AS click_count,
       arg_max(slide, seq) AS final_slide, max(seen) AS slides_seen,
       arg_min(event_id, seq) FILTER (seen = slides) AS completed_by
FROM progress
GROUP BY ALL
