SELECT page_id, selector, (min(elem_ord) FILTER (hit))::BIGINT AS elem_ord,
       count(*) FILTER (hit) AS matches
FROM (
    SELECT *, if(selector = 'header', tag = selector, list_contains(classes, selector[2:])) AS hit
    FROM (
        SELECT *, unnest(['header', '.theme-btn', '.scrollToTop-btn', '.nav-menu-btn',
                          '.nav-close-btn', '.navigation']) AS selector
        FROM page_elements
    )
)
GROUP BY page_id, selector
