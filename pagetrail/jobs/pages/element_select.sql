WITH menu_links AS (
    SELECT page_id, elem_ord, tag, attrs['href'] AS href
    FROM page_elements JOIN lineage USING (page_id, elem_ord)
    WHERE tag = 'a' AND list_contains(ancestor_classes, 'nav-items')
),
found AS (
    SELECT 'sections' AS selector, page_id, elem_ord, tag FROM page_elements WHERE tag = 'section'
    UNION
    SELECT 'menu_links', page_id, elem_ord, tag FROM menu_links
    UNION
    SELECT 'about_links', page_id, elem_ord, tag FROM menu_links WHERE contains(href, 'about')
    UNION
    SELECT 'items', page_id, elem_ord, tag
    FROM page_elements WHERE list_contains(classes, 'img-card')
    UNION
    SELECT 'items', page_id, elem_ord, tag
    FROM page_elements JOIN lineage l USING (page_id, elem_ord)
    WHERE tag = 'li'
      AND (ancestor_tag = 'ul' OR list_contains(ancestor_classes, 'facts') AND EXISTS (
        SELECT 1 FROM lineage s
        WHERE s.page_id = l.page_id AND s.elem_ord = l.ancestor_ord AND s.ancestor_tag = 'section'))
)
SELECT selector, page_id, elem_ord::BIGINT AS elem_ord, tag FROM found
