SELECT visitor_id, visit_id, event_id AS last_event_id,
       theme, icon, menu_open, open_services, open_portfolio, position, slide
FROM states
QUALIFY seq = max(seq) OVER (PARTITION BY visitor_id, visit_id)
