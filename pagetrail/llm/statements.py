"""Naive DuckDB reference queries for the jobs whose results can be expressed in SQL."""

LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM split
    )
), shared AS (
    SELECT content, true AS is_shared
    FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content
    HAVING count(*) >= 5
), cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_shared IS NULL), '') AS text,
        count(is_shared) AS lines_removed
    FROM lines LEFT JOIN shared USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# Water-filling allocation: sources reach their caps in order of size / weight. The level (tokens
# per unit of weight) is the maximum, over all prefixes of capped sources, of the remaining budget
# divided by the remaining weight.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT
        (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
        / (sum(weight) OVER () - (sum(weight) OVER filled - weight)) AS level
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source)
)
SELECT
    doc_id,
    size,
    source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
