SELECT a.page_id, a.elem_ord::BIGINT AS elem_ord, substr(a.attrs['href'], 2) AS fragment,
       count(t.elem_ord) AS targets, min(t.elem_ord)::BIGINT AS first_target_ord
FROM page_elements a
LEFT JOIN page_elements t ON t.page_id = a.page_id AND t.attrs['id'] = substr(a.attrs['href'], 2)
WHERE a.tag = 'a' AND a.attrs['href'] LIKE '#_%'
GROUP BY ALL HAVING targets <> 1
