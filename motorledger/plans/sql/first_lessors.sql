-- The name that counts for each lessor id.
SELECT tax_id, entity FROM lessors
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY src_row) = 1
