WITH parents AS (
    SELECT page_id, elem_ord AS trigger_ord, max(ancestor_ord) AS parent_ord,
           arg_max(ancestor_end, ancestor_ord) AS parent_end
    FROM lineage GROUP BY ALL
),
compared AS (
    SELECT t.page_id, t.family, t.trigger_ord, dialog_ord AS paired_ord,
           (SELECT min(b.dialog_ord) FROM dialogs b
            WHERE b.page_id = t.page_id AND b.family = t.family
              AND b.dialog_ord > parent_ord AND b.dialog_ord <= parent_end) AS beside_ord
    FROM dialog_triggers t
    LEFT JOIN dialogs USING (page_id, family, position)
    LEFT JOIN parents USING (page_id, trigger_ord)
)
SELECT *, CASE WHEN paired_ord IS NULL THEN 'no_dialog' WHEN beside_ord IS NULL THEN 'detached'
               WHEN paired_ord = beside_ord THEN 'ok' ELSE 'shifted' END AS verdict
FROM compared
