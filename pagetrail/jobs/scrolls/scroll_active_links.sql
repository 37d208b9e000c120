SELECT event_id, link_ord, href, coalesce(y > lo AND y <= hi, false) AS active
FROM scroll_steps JOIN owners USING (layout_id)
