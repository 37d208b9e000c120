SELECT event_id, visitor_id, visit_id, theme = 'dark' AS dark, icon = 'sun' AS sun
FROM states WHERE action = 'theme_toggle'
