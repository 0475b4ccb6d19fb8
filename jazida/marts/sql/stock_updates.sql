-- The stock events that give a new quantity.
SELECT * FROM $typed_events
WHERE topic = 'produtos' AND event_type = 'ESTOQUE_ATUALIZADO' AND quantidade_nova IS NOT NULL
