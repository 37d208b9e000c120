WITH outcomes AS (
    SELECT feed, event_id, if(late, 'insert', 'update') AS repair,
           theme, icon, menu_open, open_services, open_portfolio, position, slide
    FROM replayed
)
SELECT * EXCLUDE (feed) FROM outcomes WHERE feed = 'all'
EXCEPT
SELECT * EXCLUDE (feed) FROM outcomes WHERE feed = 'on time'
