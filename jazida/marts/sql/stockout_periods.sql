-- Updates without stock, grouped by the update that brings it back.
WITH followed AS (
    SELECT *, min(if(quantidade_nova > 0, struct_pack(event_ts, event_id), NULL)) OVER (
        PARTITION BY produto_id ORDER BY event_ts DESC, event_id DESC
    ) AS restocked
    FROM $stock_updates
    WHERE produto_id IS NOT NULL
)
SELECT
    produto_id,
    first(event_id ORDER BY event_ts, event_id) AS start_event_id,
    min(event_ts) AS started_at,
    min(restocked.event_ts) AS ended_at,
    count(*) AS updates
FROM followed
WHERE quantidade_nova <= 0
GROUP BY produto_id, restocked
