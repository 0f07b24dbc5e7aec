WITH RECURSIVE names AS (
    SELECT tax_id, nullif(trim(upper(entity), ' '), '') AS name, sum(liens) AS liens
    FROM (SELECT tax_id, entity, 0 AS liens FROM creditors
          UNION ALL SELECT tax_id, entity, 0 FROM lessors
          UNION ALL SELECT tax_id, entity, 1 FROM lien_history)
    WHERE tax_id IS NOT NULL GROUP BY ALL
), links AS (
    SELECT DISTINCT a.tax_id AS near, b.tax_id AS far FROM names a JOIN names b USING (name)
), reach (tax_id, reached) AS (
    SELECT tax_id, tax_id FROM names
    UNION
    SELECT tax_id, far FROM reach JOIN links ON near = reached
), members AS (
    SELECT tax_id, min(reached) AS group_id FROM reach GROUP BY ALL
)
SELECT tax_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(sum(liens)) OVER (PARTITION BY group_id))::BIGINT AS group_liens
FROM members JOIN names USING (tax_id) GROUP BY tax_id, group_id
