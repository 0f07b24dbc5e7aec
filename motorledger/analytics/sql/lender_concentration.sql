WITH counts AS (
    SELECT upper(department) AS department, date_trunc('quarter', reg_period)::DATE AS reg_quarter,
           upper(creditor_name) AS lender, count(*) AS n
    FROM current_registrations
    WHERE lien_1 = 'SI' AND reg_period IS NOT NULL AND creditor_name IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER market AS total, row_number() OVER by_size AS place,
           sum(n) OVER by_size AS running
    FROM counts
    WINDOW market AS (PARTITION BY department, reg_quarter),
           by_size AS (PARTITION BY department, reg_quarter ORDER BY n DESC, lender)
)
SELECT department, reg_quarter, sum(n)::BIGINT AS units, count(*) AS lenders,
       sum((n / total) ** 2) AS concentration, arg_min(lender, place) AS leader,
       (min(place) FILTER (running * 5 >= total * 4))::INT AS lenders_for_80
FROM ranked GROUP BY ALL
