SELECT layout_id, link_ord, href, section_ord AS owner_ord, count(event_id) AS scrolls
FROM owners LEFT JOIN hits USING (layout_id, section_ord)
GROUP BY ALL
