-- Each user's daily bytes against the median of their active days in the four weeks before.
WITH daily AS (
    SELECT
        usuario, timezone('UTC', executed_at)::DATE AS dia,
        coalesce(sum(bytes_lidos), 0)::BIGINT AS volume
    FROM (SELECT DISTINCT * FROM historico_acessos)
    GROUP BY ALL
)
SELECT
    d.usuario, d.dia, d.volume AS bytes_read,
    if(count(past.dia) >= 7, median(past.volume), NULL) AS usual_bytes,
    d.volume > 1024 ** 4 OR coalesce(d.volume > 10 * usual_bytes, false) AS is_alert
FROM daily AS d
LEFT JOIN daily AS past ON past.usuario = d.usuario AND d.dia - past.dia BETWEEN 1 AND 28
GROUP BY d.usuario, d.dia, d.volume
