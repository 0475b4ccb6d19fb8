-- Privacy requests against their due day.
SELECT
    strftime(recebida_em, '%Y-%m') AS ano_mes, tipo,
    count(*) AS requests,
    count(*) FILTER (concluida_em <= due) AS done_in_time,
    count(*) FILTER (concluida_em > due) AS done_late,
    count(*) FILTER (concluida_em IS NULL AND DATE '2026-09-05' <= due) AS open_in_time,
    count(*) FILTER (concluida_em IS NULL AND DATE '2026-09-05' > due) AS open_overdue,
    avg(concluida_em - recebida_em) AS mean_days
FROM (SELECT *, recebida_em + 15 AS due FROM solicitacoes_titular)
GROUP BY ALL
