WITH placed AS (
    SELECT page_id, elem_ord::BIGINT AS elem_ord, max(ancestor_ord)::BIGINT AS parent_ord,
           count(ancestor_ord) AS depth,
           (max(ancestor_ord) FILTER (ancestor_tag = 'section'))::BIGINT AS section_elem_ord,
           last(ancestor_id ORDER BY ancestor_ord) FILTER (ancestor_tag = 'section') AS section_id
    FROM page_elements LEFT JOIN lineage USING (page_id, elem_ord) GROUP BY ALL
)
SELECT page_id, elem_ord, parent_ord, depth,
       row_number() OVER (PARTITION BY page_id, parent_ord ORDER BY elem_ord) - 1 AS child_no,
       section_elem_ord, section_id
FROM placed
