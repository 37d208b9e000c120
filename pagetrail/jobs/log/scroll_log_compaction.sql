WITH looks AS (
    SELECT *, count(*) OVER (PARTITION BY visitor_id, visit_id ORDER BY seq DESC) AS remaining,
           CASE WHEN action = 'scroll'
                THEN concat(layout_id, '|', (y > 0) IS TRUE, (y > 500) IS TRUE, '|', ords)
           END AS look
    FROM steps LEFT JOIN (
        SELECT event_id, string_agg(section_ord, ',' ORDER BY section_ord) AS ords
        FROM hits GROUP BY event_id
    ) USING (event_id)
),
kept AS (
    SELECT * FROM looks
    QUALIFY (look = lag(look) OVER (PARTITION BY visitor_id, visit_id ORDER BY seq)) IS NOT TRUE
)
SELECT event_id, action,
       remaining - lead(remaining, 1, 0) OVER (PARTITION BY visitor_id, visit_id ORDER BY seq)
           AS stands_for
FROM kept
