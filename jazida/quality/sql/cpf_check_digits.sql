-- The verdict on each registered customer's CPF.
WITH
    bare AS (
        SELECT DISTINCT cliente_id, regexp_replace(cpf, '[. -]', '', 'g') AS cpf
        FROM $customer_register
    ),
    split AS (SELECT *, [ascii(cpf[i]) - ascii('0') FOR i IN range(1, 12)] AS digit FROM bare)
SELECT cliente_id, CASE
    WHEN cpf IS NULL OR cpf = '' THEN 'missing'
    WHEN NOT regexp_full_match(cpf, '\d{11}') THEN 'malformed'
    WHEN list_sum([digit[i] * (11 - i) FOR i IN range(1, 10)]) * 10 % 11 % 10 = digit[10]
        AND list_sum([digit[i] * (12 - i) FOR i IN range(1, 11)]) * 10 % 11 % 10 = digit[11]
        THEN 'valid'
    ELSE 'wrong_check_digit'
END AS verdict
FROM split
