SELECT event_id, coalesce(y > 0, false) AS sticky, coalesce(y > 500, false) AS show_top
FROM scroll_steps
