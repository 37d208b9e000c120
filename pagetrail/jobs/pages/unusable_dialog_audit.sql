SELECT page_id, family, position, dialog_ord, trigger_ord IS NOT NULL AS can_open,
       EXISTS (
           SELECT 1 FROM page_elements b JOIN lineage l USING (page_id, elem_ord)
           WHERE b.page_id = d.page_id AND l.ancestor_ord = d.dialog_ord AND list_contains(
               b.classes, if(d.family = 'service', 'modal-close-btn', 'portfolio-close-btn'))
       ) AS can_close
FROM dialogs d LEFT JOIN dialog_triggers USING (page_id, family, position)
WHERE trigger_ord IS NULL OR NOT can_close
