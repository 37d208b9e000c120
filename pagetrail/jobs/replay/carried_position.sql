SELECT event_id, visitor_id, visit_id, position_before AS from_y, position AS to_y
FROM states WHERE action IN ('scroll', 'scroll_top')
