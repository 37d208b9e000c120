SELECT e.layout_id, coalesce(s.section_ord, -1) AS section_ord, action,
       count(*) AS click_count, count(DISTINCT visitor_id) AS visitors
FROM states e
LEFT JOIN spans s ON e.layout_id = s.layout_id AND position_before > lo AND position_before <= hi
WHERE e.layout_id IS NOT NULL AND action IN (
    'scroll_top', 'theme_toggle', 'menu_open', 'menu_close', 'nav_click', 'service_open',
    'service_close', 'portfolio_open', 'portfolio_close', 'slide_next', 'slide_prev', 'slide_goto')
GROUP BY ALL
