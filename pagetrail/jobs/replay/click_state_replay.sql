SELECT event_id, visitor_id, visit_id,
       theme, icon, menu_open, open_services, open_portfolio, position, slide
FROM states
