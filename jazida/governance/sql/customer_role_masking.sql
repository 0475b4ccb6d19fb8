-- The register as an auditor and as a report reader see it.
SELECT 'AUDITOR' AS role, cliente_id, nome, cpf, email FROM $customer_register
UNION
SELECT 'BI_READER', cliente_id, nome, regexp_replace(cpf, '\d', '*', 'g'), email
FROM $customer_register
