SELECT ident, (row_number() OVER (ORDER BY ident))::INT AS list_pos, list_pos = 1 AS is_default
FROM region_catalog WHERE ident IN (SELECT unnest([ident_prev, ident_new]) FROM region_transitions)
