-- The order table that the change log ends in.
SELECT pedido_id, lsn, depois.* FROM $last_changes WHERE op <> 'd'
