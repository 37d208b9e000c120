-- Definitions that the jobs' DuckDB queries build on. They favour plainness over speed.
WITH logged AS (
    SELECT DISTINCT * FROM interactions
),
steps AS (
    SELECT *,
           abs(epoch_us(received_at) - epoch_us(ts)) > 600000000 AS late,
           CASE WHEN NOT isnan(scroll_y) THEN scroll_y END AS y,
           row_number() OVER (ORDER BY ts, event_id) AS seq
    FROM logged
),
scroll_steps AS (
    SELECT * FROM steps WHERE action = 'scroll'
),
spans AS (
    SELECT layout_id, section_ord::BIGINT AS section_ord, section_id,
           top - 50 AS lo, top - 50 + height AS hi
    FROM sections
),
hits AS (
    SELECT e.*, s.* EXCLUDE (layout_id)
    FROM scroll_steps e JOIN spans s ON e.layout_id = s.layout_id AND y > lo AND y <= hi
),
located AS (
    SELECT * FROM hits
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY section_ord DESC) = 1
),
linked AS (
    SELECT s.*, l.link_ord::BIGINT AS link_ord, l.href
    FROM spans s
    LEFT JOIN links l
        ON l.layout_id = s.layout_id AND s.section_id <> '' AND contains(l.href, s.section_id)
    QUALIFY row_number() OVER (PARTITION BY s.layout_id, s.section_ord ORDER BY l.link_ord) = 1
),
owners AS (
    SELECT * FROM linked WHERE link_ord IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY layout_id, link_ord ORDER BY section_ord DESC) = 1
),
settings AS (
    SELECT visitor_id,
           max(value) FILTER (key = 'saved-theme') AS theme,
           max(value) FILTER (key = 'saved-icon') AS icon
    FROM saved_state WHERE key IN ('saved-theme', 'saved-icon') GROUP BY visitor_id
),
restored AS (
    SELECT visitor_id,
           coalesce(theme = 'dark', false) AS dark,
           coalesce(theme <> '' AND icon = 'sun', false) AS sun
    FROM (SELECT DISTINCT visitor_id FROM interactions) LEFT JOIN settings USING (visitor_id)
),
store_writes AS (
    SELECT visitor_id,
           unnest(['saved-theme', 'saved-icon']) AS key,
           unnest([if(dark <> odd, 'dark', 'light'), if(sun <> odd, 'sun', 'moon')]) AS value
    FROM (
        SELECT visitor_id, count(*) % 2 = 1 AS odd
        FROM logged WHERE action = 'theme_toggle' GROUP BY visitor_id
    ) JOIN restored USING (visitor_id)
),
final_store AS (
    SELECT * FROM store_writes
    UNION ALL
    SELECT visitor_id, key, value FROM saved_state ANTI JOIN store_writes USING (visitor_id, key)
),
-- The log as a batch job sees it, and as a live job does.
feeds AS (
    SELECT 'all' AS feed, * FROM steps
    UNION ALL
    SELECT 'on time', * FROM steps WHERE NOT late
),
epochs AS (
    SELECT *,
           count(*) FILTER (action = 'theme_toggle') OVER visitor % 2 = 1 AS odd,
           count(*) FILTER (action = 'service_close') OVER visit AS service_epoch,
           count(*) FILTER (action = 'portfolio_close') OVER visit AS portfolio_epoch,
           count(target) FILTER (action = 'slide_goto') OVER visit AS slide_epoch
    FROM feeds
    WINDOW visitor AS (PARTITION BY feed, visitor_id ORDER BY seq),
           visit AS (PARTITION BY feed, visitor_id, visit_id ORDER BY seq)
),
replayed AS (
    SELECT epochs.*,
           if(dark <> odd, 'dark', 'light') AS theme,
           if(sun <> odd, 'sun', 'moon') AS icon,
           coalesce(arg_max(action = 'menu_open', seq)
               FILTER (action IN ('menu_open', 'menu_close', 'nav_click')) OVER visit, false)
               AS menu_open,
           coalesce(array_to_string(list_sort(list_distinct(
               list(target) FILTER (action = 'service_open') OVER services)), ','), '')
               AS open_services,
           coalesce(array_to_string(list_sort(list_distinct(
               list(target) FILTER (action = 'portfolio_open') OVER portfolio)), ','), '')
               AS open_portfolio,
           coalesce(arg_max(if(action = 'scroll', y, 0), seq)
               FILTER (action = 'scroll_top' OR action = 'scroll' AND y IS NOT NULL) OVER visit, 0)
               AS position,
           ((coalesce(sum(CASE action WHEN 'slide_next' THEN 1 WHEN 'slide_prev' THEN -1
               WHEN 'slide_goto' THEN target END) OVER slides, 0) % 3 + 3) % 3)::BIGINT AS slide
    FROM epochs JOIN restored USING (visitor_id)
    WINDOW visit AS (PARTITION BY feed, visitor_id, visit_id ORDER BY seq),
           services AS (PARTITION BY feed, visitor_id, visit_id, service_epoch ORDER BY seq),
           portfolio AS (PARTITION BY feed, visitor_id, visit_id, portfolio_epoch ORDER BY seq),
           slides AS (PARTITION BY feed, visitor_id, visit_id, slide_epoch ORDER BY seq)
),
states AS (
    SELECT *,
           lag(position, 1, 0) OVER visit AS position_before,
           lag(slide, 1, 0) OVER visit AS slide_before
    FROM replayed WHERE feed = 'all'
    WINDOW visit AS (PARTITION BY visitor_id, visit_id ORDER BY seq)
),
section_edges AS (
    SELECT feed, event_id, section_ord, visitor_id, visit_id, section_id,
           if(inside, 'enter', 'leave') AS edge
    FROM (
        SELECT *, coalesce(y > lo AND y <= hi, false) AS inside
        FROM feeds JOIN spans USING (layout_id) WHERE action = 'scroll'
    )
    QUALIFY inside <> coalesce(
        lag(inside) OVER (PARTITION BY feed, visitor_id, visit_id, section_ord ORDER BY seq),
        section_id = 'home', false)
),
families (family, trigger_class, dialog_class) AS (
    VALUES ('service', 'learn-more-btn', 'service-modal'),
           ('portfolio', 'img-card', 'porfolio-model')
),
dialog_triggers AS (
    SELECT page_id, family, elem_ord::BIGINT AS trigger_ord,
           row_number() OVER (PARTITION BY page_id, family ORDER BY elem_ord) - 1 AS position
    FROM page_elements JOIN families ON list_contains(classes, trigger_class)
),
dialogs AS (
    SELECT page_id, family, elem_ord::BIGINT AS dialog_ord,
           row_number() OVER (PARTITION BY page_id, family ORDER BY elem_ord) - 1 AS position
    FROM page_elements JOIN families ON list_contains(classes, dialog_class)
),
dialog_requests AS (
    SELECT e.*, page_id, family
    FROM logged e JOIN layouts USING (layout_id) JOIN families ON action = family || '_open'
    WHERE page_id IS NOT NULL
),
lineage AS (
    SELECT d.page_id, d.elem_ord, a.elem_ord AS ancestor_ord, a.end_ord AS ancestor_end,
           a.tag AS ancestor_tag, a.classes AS ancestor_classes, a.attrs['id'] AS ancestor_id
    FROM page_elements d JOIN page_elements a
        ON a.page_id = d.page_id AND a.elem_ord < d.elem_ord AND d.elem_ord <= a.end_ord
),
slide_counts AS (
    SELECT layout_id, page_id, count(*) AS slides
    FROM (
        SELECT * FROM page_elements WHERE list_has_any(classes, ['client-swiper', 'quote-reel'])
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY elem_ord) = 1
    ) c JOIN page_elements s USING (page_id) JOIN layouts USING (page_id)
    WHERE c.elem_ord < s.elem_ord AND s.elem_ord <= c.end_ord
      AND list_has_any(s.classes, ['swiper-slide', 'quote'])
    GROUP BY ALL
),
rule_paths AS (
    SELECT rule_id, generate_subscripts(paths, 1) - 1 AS path_no, unnest(paths) AS path
    FROM reveal_rules
),
path_hits AS (
    WITH RECURSIVE step_hits AS (
        SELECT rule_id, path_no, step_no, last_no, page_id, elem_ord, end_ord
        FROM (
            SELECT *, generate_subscripts(path, 1) AS step_no, unnest(path) AS s,
                   len(path) AS last_no
            FROM rule_paths
        ) JOIN page_elements e
            ON (s.tag IS NULL OR s.tag = e.tag)
           AND (s.class_name IS NULL OR list_contains(classes, s.class_name))
           AND (s.attr_name IS NULL OR contains(attrs[s.attr_name], s.attr_text))
    ),
    chains AS (
        SELECT * FROM step_hits WHERE step_no = 1
        UNION
        SELECT d.* FROM chains a JOIN step_hits d
            ON a.rule_id = d.rule_id AND a.path_no = d.path_no AND a.page_id = d.page_id
           AND a.step_no + 1 = d.step_no AND a.elem_ord < d.elem_ord AND d.elem_ord <= a.end_ord
    )
    SELECT rule_id, path_no, page_id, elem_ord::BIGINT AS elem_ord
    FROM chains WHERE step_no = last_no
),
animated AS (
    SELECT page_id, elem_ord, rule_id,
           coalesce(delay_ms, 100) AS delay_ms, coalesce(interval_ms, 0) AS interval_ms,
           coalesce(duration_ms, 2500) AS duration_ms, origin,
           coalesce(distance, '60px') AS distance, coalesce(resets, true) AS resets,
           row_number() OVER (PARTITION BY page_id, rule_id ORDER BY elem_ord) - 1 AS place
    FROM (SELECT DISTINCT page_id, elem_ord, rule_id FROM path_hits)
    JOIN reveal_rules USING (rule_id)
)
