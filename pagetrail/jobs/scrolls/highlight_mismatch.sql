SELECT s.layout_id, s.section_ord, s.link_ord, o.section_ord AS owner_ord,
       count(*) FILTER (y > s.lo AND y <= s.hi AND NOT (y > o.lo AND y <= o.hi)) AS unlit_scrolls,
       count(*) FILTER (y > o.lo AND y <= o.hi AND NOT (y > s.lo AND y <= s.hi)) AS lit_elsewhere
FROM linked s
JOIN owners o ON o.layout_id = s.layout_id AND o.link_ord = s.link_ord
LEFT JOIN scroll_steps e ON e.layout_id = s.layout_id
WHERE s.section_ord <> o.section_ord
GROUP BY ALL
