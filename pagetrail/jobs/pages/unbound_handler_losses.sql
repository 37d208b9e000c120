WITH features (place, feature, need, actions) AS (
    VALUES (1, 'carousel', 'carousel_script', ['slide_next', 'slide_prev', 'slide_goto']),
           (2, 'theme', 'theme-btn', ['theme_toggle']),
           (3, 'back_to_top', 'scrollToTop-btn', ['scroll_top']),
           (4, 'highlight', NULL, ['scroll']),
           (5, 'menu_open', 'nav-menu-btn', ['menu_open']),
           (6, 'menu_close', 'nav-close-btn', ['menu_close', 'nav_click']),
           (7, 'reveal', 'reveal_script', [])
),
scripts AS (
    SELECT page_id, elem_ord, translate(attrs['src'], capitals, lower(capitals)) AS src
    FROM page_elements, (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals)
    WHERE tag = 'script' AND attrs['src'] <> ''
),
met AS (
    SELECT page_id, unnest(classes) AS need, false AS is_script FROM page_elements
    UNION
    SELECT page_id, need, true
    FROM scripts s
    JOIN (VALUES ('carousel_script', 'swiper'), ('reveal_script', 'scrollreveal')) l(need, name)
        ON contains(src, name)
    WHERE NOT EXISTS (
        FROM (
            SELECT max(elem_ord) AS main_ord FROM scripts own
            WHERE own.page_id = s.page_id AND NOT regexp_matches(own.src, 'swiper|scrollreveal')
        ) WHERE main_ord < s.elem_ord
    )
),
judged AS (
    SELECT p.page_id, feature, actions,
           coalesce(string_agg(f.need, ',') FILTER (m.need IS NULL)
               OVER (PARTITION BY p.page_id ORDER BY place), '') AS blockers
    FROM (SELECT DISTINCT page_id FROM page_elements) p CROSS JOIN features f
    LEFT JOIN met m
        ON m.page_id = p.page_id AND m.need = f.need AND is_script = suffix(f.need, '_script')
)
SELECT j.page_id, feature, blockers, blockers = '' AS set_up, count(event_id) AS lost_events,
       count(DISTINCT (visitor_id, visit_id)) FILTER (event_id IS NOT NULL) AS lost_visits
FROM judged j LEFT JOIN (FROM logged JOIN layouts USING (layout_id)) e
    ON e.page_id = j.page_id AND blockers <> '' AND list_contains(actions, action)
GROUP BY ALL
