SELECT e.event_id, coalesce(h.section_ord, -1) AS section_ord, e.visitor_id, e.y AS scroll_y,
       h.section_id, coalesce(e.y > 0, false) AS sticky, coalesce(e.y > 500, false) AS show_top
FROM scroll_steps e LEFT JOIN hits h USING (event_id)
