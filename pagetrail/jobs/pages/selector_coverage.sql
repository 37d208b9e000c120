SELECT rule_id, path_no, count(elem_ord) AS element_count, count(DISTINCT page_id) AS page_count,
       count(*) FILTER (ways = 1) AS sole_count
FROM rule_paths LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY rule_id, page_id, elem_ord) AS ways FROM path_hits
) USING (rule_id, path_no)
GROUP BY ALL
