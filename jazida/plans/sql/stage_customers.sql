-- The register with the CPF masked.
SELECT cliente_id, nome, '***.***.***-' || right(cpf, 2) AS cpf, email, data_cadastro
FROM $customer_register
