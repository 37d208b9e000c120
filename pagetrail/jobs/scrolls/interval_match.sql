SELECT event_id, layout_id, section_ord, (y - lo) / (hi - lo) AS progress FROM hits
