SELECT visitor_id, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM interactions GROUP BY visitor_id QUALIFY est_rows > 0.002 * total_rows
