WITH arrivals AS (
    SELECT * FROM located WHERE section_id <> ''
    QUALIFY section_id IS DISTINCT FROM
        lag(section_id) OVER (PARTITION BY visitor_id, visit_id ORDER BY seq)
),
routes AS (
    SELECT string_agg(section_id, '>' ORDER BY seq) AS path
    FROM arrivals GROUP BY visitor_id, visit_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path) AS place, path, count(*) AS visits
FROM routes GROUP BY path QUALIFY place <= 100
