SELECT make_timestamp(epoch_us(received_at))::DATE AS day,
       sum(copies)::BIGINT AS raw_rows, count(*) AS events, count(*) FILTER (late) AS late,
       count(*) FILTER (action NOT IN (
           'scroll', 'scroll_top', 'theme_toggle', 'menu_open', 'menu_close', 'nav_click',
           'service_open', 'service_close', 'portfolio_open', 'portfolio_close',
           'slide_next', 'slide_prev', 'slide_goto')) AS unknown_action,
       count(*) FILTER (measured_w IS NULL) AS unknown_layout,
       count(*) FILTER (action = 'scroll' AND y IS NULL) AS bad_position,
       count(*) FILTER (target IS NULL AND action IN (
           'service_open', 'portfolio_open', 'slide_goto', 'nav_click')) AS missing_target
FROM steps
JOIN (SELECT event_id, count(*) AS copies FROM interactions GROUP BY event_id) USING (event_id)
LEFT JOIN layouts USING (layout_id)
GROUP BY day
