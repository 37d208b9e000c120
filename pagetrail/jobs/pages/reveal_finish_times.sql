SELECT page_id, count(rule_id) AS animations, max(end_ms) AS finish_ms,
       first(rule_id ORDER BY end_ms DESC, rule_id) AS last_rule_id
FROM (SELECT DISTINCT page_id FROM page_elements)
LEFT JOIN (
    SELECT *, delay_ms + place * interval_ms + duration_ms AS end_ms FROM animated
) USING (page_id)
GROUP BY page_id
