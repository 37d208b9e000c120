SELECT page_id, elem_ord, string_agg(rule_id, ',' ORDER BY rule_id) AS rule_ids,
       min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms,
       count(DISTINCT origin) AS origins
FROM animated GROUP BY page_id, elem_ord HAVING count(*) > 1
