SELECT visitor_id, key, s.value AS old_value, w.value AS new_value
FROM store_writes w LEFT JOIN saved_state s USING (visitor_id, key)
WHERE s.value IS DISTINCT FROM w.value
