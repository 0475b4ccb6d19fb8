-- Every pair of long names within two edits, found by comparing them all.
WITH names AS (
    SELECT DISTINCT cliente_id, regexp_replace(lower(trim(nome, ' ')), ' +', ' ', 'g') AS name
    FROM $customer_register
    WHERE length(name) >= 15
),
-- DuckDB counts edits in bytes, so every other character gets a one-byte stand-in.
letters AS (SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM names),
alphabet AS (
    SELECT
        string_agg(letter, '') AS used,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS stand_ins
    FROM letters
),
spelled AS (
    SELECT cliente_id, translate(name, (SELECT used FROM alphabet), (SELECT stand_ins FROM alphabet)) AS name
    FROM names
)
SELECT
    a.cliente_id AS cliente_id_a, b.cliente_id AS cliente_id_b,
    if(abs(length(a.name) - length(b.name)) <= 2, levenshtein(a.name, b.name), NULL)::INT AS distance
FROM spelled AS a JOIN spelled AS b ON a.cliente_id < b.cliente_id
WHERE distance <= 2
