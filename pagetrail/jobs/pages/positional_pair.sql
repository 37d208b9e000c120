SELECT page_id, family, position, trigger_ord, dialog_ord
FROM dialog_triggers LEFT JOIN dialogs USING (page_id, family, position)
