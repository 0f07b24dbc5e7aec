WITH monthly AS (
    SELECT vehicle_key, reg_period, min(upper(entity)) AS holder FROM keyed_history
    WHERE vehicle_key IS NOT NULL AND reg_period IS NOT NULL AND entity IS NOT NULL GROUP BY ALL
)
SELECT a.holder AS from_entity, b.holder AS to_entity, count(*) AS moves,
       avg(date_diff('month', a.reg_period, b.reg_period)) AS mean_months,
       count(*) / sum(count(*)) OVER (PARTITION BY a.holder) AS share_of_outflow
FROM monthly b ASOF JOIN monthly a ON a.vehicle_key = b.vehicle_key AND a.reg_period < b.reg_period
GROUP BY a.holder, b.holder
