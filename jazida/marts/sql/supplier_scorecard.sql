-- Each supplier's lines, with the totals of their parts beside them.
WITH
    lines AS (
        SELECT
            l_suppkey AS s_suppkey, l_returnflag IS NOT DISTINCT FROM 'R' AS returned,
            if(isfinite(l_quantity), l_quantity, 0) AS quantity,
            if(isfinite(l_extendedprice), l_extendedprice, 0)
                * (1 - if(isfinite(l_discount), l_discount, 0)) AS value,
            if(quantity > 0 AND value > 0, l_partkey, NULL) AS part
        FROM lineitem SEMI JOIN supplier ON l_suppkey = supplier.s_suppkey
    ),
    priced AS (
        SELECT
            *, sum(value) OVER market / sum(quantity) OVER market AS mean_price,
            sum(quantity) OVER (PARTITION BY part, s_suppkey) / sum(quantity) OVER market AS share
        FROM lines
        WINDOW market AS (PARTITION BY part)
    )
SELECT
    s_suppkey, s_name, count(value) AS line_count, coalesce(sum(value), 0) AS total_value,
    count(*) FILTER (returned) / nullif(line_count, 0) AS return_rate,
    if(line_count > 0, rank() OVER (ORDER BY return_rate DESC NULLS LAST), NULL) AS return_rank,
    sum(value) FILTER (part IS NOT NULL) / sum(quantity * mean_price) FILTER (part IS NOT NULL)
        AS price_index,
    count(DISTINCT part) AS parts, max(share) FILTER (part IS NOT NULL) AS max_part_share
FROM supplier LEFT JOIN priced USING (s_suppkey)
GROUP BY s_suppkey, s_name
