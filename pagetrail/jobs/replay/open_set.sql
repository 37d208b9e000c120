SELECT event_id, visitor_id, visit_id, family,
       if(family = 'service', open_services, open_portfolio) AS dialogs
FROM states JOIN families ON action IN (family || '_open', family || '_close')
