-- The rows of the newest customer extract, repeats included.
SELECT *
FROM clientes_cadastro
WHERE data_extracao = (SELECT max(data_extracao) FROM clientes_cadastro)
