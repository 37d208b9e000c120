WITH clicks AS (
    SELECT *, if(family = 'service', service_epoch, portfolio_epoch) AS epoch
    FROM states JOIN families ON action IN (family || '_open', family || '_close')
),
opens AS (
    SELECT * FROM clicks WHERE action = family || '_open' AND target IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY visitor_id, visit_id, family, epoch, target)
)
SELECT o.event_id AS open_event_id, o.family, o.target::BIGINT AS target,
       len(string_split(if(o.family = 'service', o.open_services, o.open_portfolio), ',')) - 1
           AS already_open,
       c.event_id AS close_event_id, epoch_us(c.ts) - epoch_us(o.ts) AS open_us
FROM opens o LEFT JOIN clicks c
    ON c.visitor_id = o.visitor_id AND c.visit_id = o.visit_id
   AND c.action = o.family || '_close' AND c.epoch = o.epoch + 1
