WITH names AS (SELECT DISTINCT upper(site_name) AS name FROM sites WHERE site_name IS NOT NULL),
spellings AS (
    SELECT aliased_showroom AS spelling, count(*) AS units FROM keyed_sales
    WHERE aliased_showroom IS NOT NULL AND aliased_showroom NOT IN (SELECT name FROM names)
    GROUP BY ALL
), distances AS (
    SELECT spelling, name AS suggestion,
           levenshtein(regexp_replace(strip_accents(spelling), '[^A-Z0-9]', '', 'g'),
                       regexp_replace(strip_accents(name), '[^A-Z0-9]', '', 'g'))::INT AS distance
    FROM spellings JOIN names ON spelling <> name
)
SELECT s.spelling, units, suggestion, distance
FROM spellings s LEFT JOIN distances d ON d.spelling = s.spelling AND distance <= 8
QUALIFY row_number() OVER (PARTITION BY s.spelling ORDER BY distance, suggestion) = 1
