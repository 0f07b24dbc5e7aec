WITH begun AS (
    SELECT * FROM lien_holder_timeline WHERE valid_from <= DATE '2022-06-01'
), months AS (
    SELECT tax_id, unnest(generate_series(min(valid_from), DATE '2022-06-01', INTERVAL 1 MONTH))::DATE
        AS book_month
    FROM begun GROUP BY tax_id
), books AS (
    SELECT tax_id, book_month,
           count(*) FILTER (valid_from < book_month AND coalesce(valid_to >= book_month, true)) AS opening,
           count(*) FILTER (valid_from = book_month AND spell_no = 1) AS new_vehicles,
           count(*) FILTER (valid_from = book_month AND spell_no > 1) AS won,
           count(*) FILTER (valid_to = book_month) AS lost,
           count(*) FILTER (valid_from <= book_month AND coalesce(valid_to > book_month, true)) AS closing
    FROM months JOIN begun USING (tax_id) GROUP BY ALL
)
SELECT *, closing / sum(closing) OVER (PARTITION BY book_month) AS book_share FROM books
