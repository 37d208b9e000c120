WITH clicks AS (
    SELECT *, lead(seq) OVER (PARTITION BY visitor_id, visit_id ORDER BY seq) AS next_seq
    FROM steps WHERE action = 'nav_click'
),
aims AS (
    SELECT c.*, l.link_ord,
           (SELECT min(section_ord) FROM spans s
            WHERE s.layout_id = c.layout_id AND section_id <> '' AND contains(l.href, '#')
              AND section_id = substr(l.href, strpos(l.href, '#') + 1)) AS section_ord
    FROM clicks c LEFT JOIN links l ON l.layout_id = c.layout_id AND l.link_ord = c.target
),
landings AS (
    SELECT *,
           (SELECT epoch_us(min(h.ts)) FROM hits h
            WHERE h.visitor_id = a.visitor_id AND h.visit_id = a.visit_id
              AND h.layout_id = a.layout_id AND h.section_ord = a.section_ord
              AND h.seq > a.seq AND (a.next_seq IS NULL OR h.seq < a.next_seq))
           - epoch_us(ts) AS took_us
    FROM aims a
)
SELECT event_id,
       CASE WHEN link_ord IS NULL THEN 'no_link' WHEN section_ord IS NULL THEN 'no_section'
            WHEN took_us IS NULL THEN 'missed' ELSE 'landed' END AS outcome,
       section_ord, took_us
FROM landings
