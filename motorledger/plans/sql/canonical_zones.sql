-- The distinct zone assignments, upper-cased and aliased.
SELECT DISTINCT coalesce(a.canonical, upper(z.showroom)) AS showroom,
       upper(z.finance_zone) AS finance_zone, upper(z.market_type) AS market_type
FROM showroom_zones z
LEFT JOIN first_aliases a ON a.alias_kind = 'zone' AND a.spelling = upper(z.showroom)
