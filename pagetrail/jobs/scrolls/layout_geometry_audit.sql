WITH pieces AS (
    SELECT layout_id, y AS a, lead(y) OVER (PARTITION BY layout_id ORDER BY y) AS b
    FROM (SELECT DISTINCT layout_id, unnest([lo, hi]) AS y FROM spans WHERE hi > lo)
    QUALIFY b IS NOT NULL
),
kinds AS (
    SELECT p.layout_id, a, b,
           CASE count(lo) WHEN 0 THEN 'gap' WHEN 1 THEN 'single' ELSE 'overlap' END AS kind
    FROM pieces p LEFT JOIN spans s ON s.layout_id = p.layout_id AND lo <= a AND hi >= b
    GROUP BY p.layout_id, a, b
),
faults AS (
    SELECT layout_id, min(a) AS from_y, max(b) AS to_y, kind
    FROM (
        SELECT *, row_number() OVER (PARTITION BY layout_id ORDER BY a)
                - row_number() OVER (PARTITION BY layout_id, kind ORDER BY a) AS island
        FROM kinds
    )
    WHERE kind <> 'single' GROUP BY layout_id, kind, island
)
SELECT f.layout_id, from_y, to_y, kind, count(event_id) AS scrolls
FROM faults f LEFT JOIN scroll_steps e ON e.layout_id = f.layout_id AND y > from_y AND y <= to_y
GROUP BY ALL
