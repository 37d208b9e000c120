WITH folded AS (
    SELECT page_id, elem_ord::BIGINT AS elem_ord, tag,
           translate(attrs['src'], capitals, lower(capitals)) AS src,
           translate(attrs['rel'], capitals, lower(capitals)) AS rel,
           translate(attrs['href'], capitals, lower(capitals)) AS href
    FROM page_elements, (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals)
),
offers AS (
    SELECT page_id, dependency,
           min(elem_ord) FILTER (CASE dependency
               WHEN 'carousel_script' THEN tag = 'script' AND contains(src, 'swiper')
               WHEN 'reveal_script' THEN tag = 'script' AND contains(src, 'scrollreveal')
               ELSE tag = 'link' AND rel = 'stylesheet' AND href <> ''
                    AND contains(href, 'swiper') = (dependency = 'carousel_style')
           END) AS provider_ord,
           max(elem_ord) FILTER (tag = 'script' AND src <> ''
               AND NOT contains(src, 'swiper') AND NOT contains(src, 'scrollreveal')) AS main_ord
    FROM folded,
         unnest(['carousel_script', 'reveal_script', 'carousel_style', 'page_style']) d(dependency)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN provider_ord IS NULL THEN 'missing'
            WHEN dependency LIKE '%script' AND provider_ord > main_ord THEN 'late'
            ELSE 'ok' END AS status,
       (SELECT count(DISTINCT (visitor_id, visit_id))
        FROM interactions JOIN layouts l USING (layout_id) WHERE l.page_id = o.page_id) AS visits
FROM offers o
