-- uses: table_read_back, struct_expand
SELECT id AS old_id, * EXCLUDE (id) FROM table_read_back
UNION ALL
SELECT NULL, * FROM struct_expand
