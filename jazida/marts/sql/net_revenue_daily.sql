-- Invoiced revenue less returns, discounts and taxes per shipping day.
WITH lines AS (
    SELECT
        l_shipdate::DATE AS dia,
        if(isfinite(l_extendedprice), l_extendedprice, 0) AS price,
        if(isfinite(l_discount), l_discount, 0) AS discount,
        if(isfinite(l_tax), l_tax, 0) AS tax,
        l_returnflag = 'R' AS returned
    FROM lineitem
)
SELECT
    dia,
    sum(price) AS faturamento,
    sum(if(returned, price, 0)) AS devolucoes,
    sum(if(returned, 0, price * discount)) AS descontos,
    sum(if(returned, 0, price * (1 - discount) * tax)) AS impostos,
    faturamento - devolucoes - descontos - impostos AS receita_liquida
FROM lines
GROUP BY dia
