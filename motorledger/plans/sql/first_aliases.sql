-- The rule that counts for each spelling.
SELECT * FROM name_aliases
QUALIFY row_number() OVER (PARTITION BY alias_kind, spelling ORDER BY src_row) = 1
