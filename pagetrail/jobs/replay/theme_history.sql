WITH starts AS (
    SELECT visitor_id, 0 AS spell_no, min(ts) AS valid_from FROM logged GROUP BY visitor_id
    UNION ALL
    SELECT visitor_id, row_number() OVER (PARTITION BY visitor_id ORDER BY seq), ts
    FROM steps WHERE action = 'theme_toggle'
)
SELECT visitor_id, spell_no, if(dark <> (spell_no % 2 = 1), 'dark', 'light') AS theme, valid_from,
       lead(valid_from) OVER (PARTITION BY visitor_id ORDER BY spell_no) AS valid_to
FROM starts JOIN restored USING (visitor_id)
