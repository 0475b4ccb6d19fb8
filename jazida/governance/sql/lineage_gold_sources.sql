-- The fewest feeding steps from each bronze table to each gold table.
WITH RECURSIVE
    edges AS (FROM $feeding_edges),
    paths(origin, node, hops) USING KEY (origin, node) AS (
        SELECT feeder, fed, 1 FROM edges WHERE starts_with(feeder, 'bronze.')
        UNION ALL
        SELECT DISTINCT paths.origin, fed, paths.hops + 1
        FROM paths
        JOIN edges ON feeder = paths.node
        ANTI JOIN recurring.paths AS known ON known.origin = paths.origin AND known.node = fed
    )
SELECT
    node AS gold_object, origin AS bronze_object, hops,
    starts_with(origin, 'bronze.cliente.') AS from_customer_data
FROM paths
WHERE starts_with(node, 'gold.')
