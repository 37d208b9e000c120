SELECT event_id, visitor_id, visit_id, menu_open
FROM states WHERE action IN ('menu_open', 'menu_close', 'nav_click')
