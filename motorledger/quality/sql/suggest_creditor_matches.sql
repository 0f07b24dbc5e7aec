WITH typed AS (SELECT *, creditor_id::VARCHAR AS a FROM unknown_creditor_counts),
listed AS (SELECT *, tax_id::VARCHAR AS b FROM first_creditors WHERE entity IS NOT NULL)
SELECT creditor_id, tax_id AS suggested_tax_id, entity AS suggested_name,
       CASE WHEN length(a) = length(b) THEN 'one_digit' ELSE 'check_digit' END AS match_kind, units,
       count(*) OVER (PARTITION BY creditor_id) AS candidates
FROM typed JOIN listed
  ON CASE WHEN length(a) = length(b) THEN hamming(a, b) = 1
          ELSE length(a) = length(b) + 1 AND starts_with(a, b) END
