WITH numbered AS (
    SELECT page_id, elem_ord, end_ord,
           row_number() OVER (PARTITION BY page_id ORDER BY elem_ord) - 1 AS section_ord
    FROM page_elements WHERE tag = 'section'
),
housed AS (
    SELECT a.page_id, rule_id, a.elem_ord, resets, max(section_ord) AS section_ord
    FROM animated a JOIN numbered s
        ON s.page_id = a.page_id AND a.elem_ord BETWEEN s.elem_ord AND s.end_ord
    GROUP BY ALL
),
entries AS (
    SELECT page_id, section_ord, visitor_id, visit_id, seq,
           coalesce(y > lo AND y <= hi, false) AS inside
    FROM scroll_steps JOIN spans USING (layout_id) JOIN layouts USING (layout_id)
    QUALIFY inside AND NOT lag(inside, 1, false)
        OVER (PARTITION BY visitor_id, visit_id, page_id, section_ord ORDER BY seq)
),
shows AS (
    SELECT page_id, rule_id, elem_ord,
           row_number() OVER (
               PARTITION BY page_id, rule_id, elem_ord, visitor_id, visit_id ORDER BY seq) AS nth
    FROM housed JOIN entries USING (page_id, section_ord)
    QUALIFY resets OR nth = 1
)
SELECT page_id, rule_id, count(DISTINCT elem_ord) AS animations, count(nth) AS plays,
       count(*) FILTER (nth > 1) AS replays, count(*) FILTER (nth IS NULL) AS unplayed
FROM housed LEFT JOIN shows USING (page_id, rule_id, elem_ord)
GROUP BY ALL
