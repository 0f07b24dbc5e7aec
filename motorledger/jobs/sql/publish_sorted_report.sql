WITH counts AS (
    SELECT reg_date, aliased_brand AS brand, upper(department) AS department, municipality, lien_1,
           count(*) AS units
    FROM current_registrations GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY reg_date NULLS LAST, brand NULLS LAST, department NULLS LAST,
                                   municipality NULLS LAST, lien_1 NULLS LAST) AS line_no, *
FROM counts
