SELECT event_id, viewport_w::BIGINT AS viewport_w,
       coalesce(viewport_w <= 730, false) AS max_730,
       coalesce(viewport_w <= 1070, false) AS max_1070
FROM logged
