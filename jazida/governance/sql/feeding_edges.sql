-- Each table that a query read, with the table that it wrote.
SELECT DISTINCT unnest(objetos_lidos) AS feeder, objeto_escrito AS fed
FROM historico_acessos
WHERE objeto_escrito IS NOT NULL
