SELECT visitor_id, if(s.theme = 'dark', 'dark', 'light') AS theme,
       if(s.theme <> '' AND s.icon = 'sun', 'sun', 'moon') AS icon
FROM settings s
