WITH opened AS (
    SELECT page_id, family, dialog_ord, count(DISTINCT visitor_id) AS visitors, count(*) AS opens
    FROM (SELECT *, target AS position FROM dialog_requests)
    JOIN dialog_triggers USING (page_id, family, position)
    JOIN dialogs USING (page_id, family, position)
    GROUP BY ALL
)
SELECT page_id,
       row_number() OVER (
           PARTITION BY page_id ORDER BY visitors DESC, opens DESC, dialog_ord, family) AS place,
       family, dialog_ord, visitors, opens
FROM opened QUALIFY place <= 3
