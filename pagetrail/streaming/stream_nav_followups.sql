SELECT c.event_id, c.layout_id, c.target::BIGINT AS target, count(s.event_id) AS scrolls,
       arg_max(s.event_id, s.seq) AS last_scroll_id
FROM steps c
LEFT JOIN (SELECT * FROM scroll_steps WHERE NOT late) s
    ON s.visitor_id = c.visitor_id AND s.visit_id = c.visit_id
   AND epoch_us(s.ts) BETWEEN epoch_us(c.ts) AND epoch_us(c.ts) + 2000000
WHERE c.action = 'nav_click' AND NOT c.late
GROUP BY ALL
