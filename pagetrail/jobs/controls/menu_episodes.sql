WITH clicks AS (
    SELECT *, lag(action, 1, '') OVER (PARTITION BY visitor_id, visit_id ORDER BY seq) AS prior
    FROM steps WHERE action IN ('menu_open', 'menu_close', 'nav_click')
)
SELECT o.event_id AS open_event_id, o.visitor_id, o.visit_id, c.action AS closed_by,
       epoch_us(c.ts) - epoch_us(o.ts) AS open_us,
       (SELECT count(*) FROM clicks r
        WHERE r.visitor_id = o.visitor_id AND r.visit_id = o.visit_id
          AND r.seq > o.seq AND (c.seq IS NULL OR r.seq < c.seq)) AS repeat_opens
FROM (SELECT * FROM clicks WHERE action = 'menu_open' AND prior <> 'menu_open') o
ASOF LEFT JOIN (SELECT * FROM clicks WHERE action <> 'menu_open') c
    ON o.visitor_id = c.visitor_id AND o.visit_id = c.visit_id AND o.seq < c.seq
