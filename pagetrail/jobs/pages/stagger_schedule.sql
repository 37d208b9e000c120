SELECT page_id, elem_ord, rule_id, delay_ms + place * interval_ms AS start_ms,
       start_ms + duration_ms AS end_ms
FROM animated
