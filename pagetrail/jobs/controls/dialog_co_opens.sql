WITH opened AS (
    SELECT *, count(*) OVER (PARTITION BY page_id, dialog) AS visits
    FROM (
        SELECT DISTINCT page_id, visitor_id, visit_id, family || ':' || target AS dialog
        FROM dialog_requests WHERE target IS NOT NULL
    )
)
SELECT page_id, a.dialog AS dialog_a, b.dialog AS dialog_b, count(*) AS both_visits,
       count(*) / (max(a.visits) + max(b.visits) - count(*)) AS jaccard
FROM opened a JOIN opened b USING (page_id, visitor_id, visit_id)
WHERE a.dialog < b.dialog GROUP BY ALL
