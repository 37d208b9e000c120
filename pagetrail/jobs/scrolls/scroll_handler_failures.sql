WITH failing AS (
    SELECT * FROM linked WHERE link_ord IS NULL
    QUALIFY row_number() OVER (PARTITION BY layout_id ORDER BY section_ord) = 1
)
SELECT layout_id, section_ord AS failing_ord, section_id,
       (SELECT count(*) FROM spans s
        WHERE s.layout_id = f.layout_id AND s.section_ord > f.section_ord) AS skipped_sections,
       (SELECT count(*) FROM scroll_steps e WHERE e.layout_id = f.layout_id) AS scrolls,
       (SELECT count(DISTINCT event_id) FROM hits h
        WHERE h.layout_id = f.layout_id AND h.section_ord >= f.section_ord) AS lost_scrolls
FROM failing f
