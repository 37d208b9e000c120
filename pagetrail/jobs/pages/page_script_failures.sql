WITH failing AS (
    SELECT page_id,
           list_filter(['theme-btn', 'scrollToTop-btn', 'nav-menu-btn', 'nav-close-btn'],
                       lambda needed: NOT list_contains(present, needed)) AS lacking
    FROM (SELECT page_id, flatten(list(classes)) AS present FROM page_elements GROUP BY page_id)
)
SELECT page_id, lacking[1] AS stops_at, len(lacking) AS missing,
       count(DISTINCT (visitor_id, visit_id)) FILTER (event_id IS NOT NULL) AS visits,
       count(DISTINCT visitor_id) AS visitors
FROM failing LEFT JOIN layouts USING (page_id) LEFT JOIN interactions USING (layout_id)
WHERE len(lacking) > 0 GROUP BY ALL
