SELECT visitor_id, theme, icon,
       CASE WHEN coalesce(theme, '') = '' OR coalesce(icon, '') = '' THEN 'incomplete'
            WHEN theme NOT IN ('dark', 'light') OR icon NOT IN ('sun', 'moon') THEN 'invalid'
            WHEN theme || ' ' || icon IN ('dark moon', 'light sun') THEN 'mismatched'
       END AS problem,
       visitor_id IN (SELECT visitor_id FROM logged WHERE action = 'theme_toggle') AS overwritten
FROM settings WHERE problem IS NOT NULL
