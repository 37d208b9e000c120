SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, section_id,
       count(DISTINCT event_id) AS scrolls, count(DISTINCT visitor_id) AS visitors
FROM hits WHERE NOT late AND section_id IS NOT NULL GROUP BY ALL
