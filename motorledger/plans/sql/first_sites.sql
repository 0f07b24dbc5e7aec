-- The row that counts for each site.
SELECT * FROM sites WHERE site_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY src_row) = 1
