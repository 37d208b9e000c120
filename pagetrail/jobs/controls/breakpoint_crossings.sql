SELECT event_id, visitor_id, visit_id,
       lag(to_band) OVER (PARTITION BY visitor_id, visit_id ORDER BY seq) AS from_band,
       to_band, menu_open
FROM (
    SELECT *, if(viewport_w <= 730, 'narrow', if(viewport_w <= 1070, 'medium', 'wide')) AS to_band
    FROM states WHERE viewport_w IS NOT NULL
)
QUALIFY from_band <> to_band
