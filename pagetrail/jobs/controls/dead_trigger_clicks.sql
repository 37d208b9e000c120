WITH judged AS (
    SELECT *,
           (SELECT count(*) FROM dialog_triggers t
            WHERE t.page_id = r.page_id AND t.family = r.family) AS trigger_count,
           (SELECT count(*) FROM dialogs d
            WHERE d.page_id = r.page_id AND d.family = r.family) AS dialog_count
    FROM dialog_requests r WHERE page_id IN (SELECT page_id FROM page_elements)
)
SELECT event_id, page_id, family, target::BIGINT AS target,
       CASE WHEN target IS NULL OR target < 0 OR target >= trigger_count THEN 'no_trigger'
            WHEN target >= dialog_count THEN 'no_dialog' END AS problem
FROM judged WHERE problem IS NOT NULL
