-- The name that counts for each creditor id.
SELECT tax_id, entity FROM creditors
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY src_row) = 1
