WITH active_days AS (
    SELECT visitor_id, make_timestamp(epoch_us(ts))::DATE AS day,
           count(*) FILTER (action = 'theme_toggle') AS toggles
    FROM logged GROUP BY ALL
),
standings AS (
    SELECT d.day, visitor_id, sum(toggles) % 2 = 1 AS odd,
           sum(if(a.day = d.day, toggles, 0)) % 2 = 1 AS odd_today
    FROM (SELECT DISTINCT day FROM active_days) d JOIN active_days a ON a.day <= d.day
    GROUP BY d.day, visitor_id
)
SELECT day, count(*) AS known_visitors, count(*) FILTER (dark <> odd) AS dark_visitors,
       count(*) FILTER (odd_today) AS switched, dark_visitors / known_visitors AS dark_share
FROM standings JOIN restored USING (visitor_id) GROUP BY day
