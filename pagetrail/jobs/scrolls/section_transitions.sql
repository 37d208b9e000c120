SELECT layout_id, from_ord, to_ord, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY layout_id, from_ord) AS share
FROM (
    SELECT layout_id, section_ord AS to_ord,
           lag(section_ord) OVER (PARTITION BY visitor_id, visit_id, layout_id ORDER BY seq)
               AS from_ord
    FROM located
)
WHERE from_ord <> to_ord
GROUP BY layout_id, from_ord, to_ord
