WITH depths AS (
    SELECT layout_id, max(y) AS deepest FROM scroll_steps WHERE y IS NOT NULL
    GROUP BY visitor_id, visit_id, layout_id
),
bottoms AS (
    SELECT layout_id, max(top + height) AS bottom FROM sections GROUP BY layout_id
),
counts AS (
    SELECT if(measured_w <= 730, 'narrow', if(measured_w <= 1070, 'medium', 'wide')) AS width_band,
           least(greatest(floor(10 * deepest / bottom), 0), 9)::BIGINT AS tenth, count(*) AS views
    FROM depths JOIN bottoms USING (layout_id) JOIN layouts USING (layout_id)
    WHERE bottom > 0 GROUP BY ALL
)
SELECT *, views / sum(views) OVER (PARTITION BY width_band) AS share FROM counts
