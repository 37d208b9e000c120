SELECT layout_id,
       count(*) FILTER (position_before <= 500 AND position > 500) AS appearances,
       count(*) FILTER (action = 'scroll_top') AS presses,
       count(*) FILTER (action = 'scroll_top' AND position_before <= 500) AS hidden_presses,
       avg(position_before) FILTER (action = 'scroll_top') AS mean_from_y
FROM states WHERE layout_id IS NOT NULL GROUP BY layout_id
