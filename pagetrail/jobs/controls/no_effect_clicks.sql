SELECT layout_id, action, count(*) AS click_count, count(*) FILTER (idle) AS no_effect
FROM (
    SELECT *, slide = slide_before
          AND menu_open = lag(menu_open, 1, false) OVER visit
          AND open_services = lag(open_services, 1, '') OVER visit
          AND open_portfolio = lag(open_portfolio, 1, '') OVER visit AS idle
    FROM states WINDOW visit AS (PARTITION BY visitor_id, visit_id ORDER BY seq)
)
WHERE layout_id IS NOT NULL AND action IN ('menu_open', 'menu_close', 'slide_goto',
    'service_open', 'service_close', 'portfolio_open', 'portfolio_close')
GROUP BY ALL
