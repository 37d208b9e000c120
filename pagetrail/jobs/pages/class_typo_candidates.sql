WITH script AS (
    SELECT unnest(['service-modal', 'learn-more-btn', 'modal-close-btn', 'porfolio-model',
        'img-card', 'portfolio-close-btn', 'client-swiper', 'theme-btn', 'scrollToTop-btn',
        'nav-items', 'nav-menu-btn', 'nav-close-btn', 'navigation']) AS wanted
),
-- LIKE counts code points, whereas DuckDB's edit distance counts bytes.
slips AS (
    SELECT wanted, unnest([left(wanted, i) || '_' || substr(wanted, i + 1),
                           left(wanted, i) || '_' || substr(wanted, i + 2),
                           left(wanted, i) || substr(wanted, i + 2)]) AS slip
    FROM (SELECT wanted, unnest(range(len(wanted) + 1)) AS i FROM script)
),
tokens AS (
    SELECT page_id, elem_ord, unnest(classes) AS found FROM page_elements
),
near AS (
    SELECT DISTINCT wanted, found
    FROM (SELECT DISTINCT found FROM tokens) JOIN slips ON found LIKE slip
    WHERE found NOT IN (SELECT wanted FROM script)
)
SELECT wanted, t.found, count(*) AS element_count, count(DISTINCT t.page_id) AS page_count,
       count(DISTINCT t.page_id) FILTER (r.found IS NULL) AS pages_without
FROM near JOIN tokens t ON t.found = near.found
LEFT JOIN (SELECT DISTINCT page_id, found FROM tokens) r
    ON r.page_id = t.page_id AND r.found = wanted
GROUP BY ALL
