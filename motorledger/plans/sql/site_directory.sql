SELECT DISTINCT s.* EXCLUDE (src_row), upper(site_name) AS showroom, finance_zone, market_type
FROM sites s LEFT JOIN canonical_zones z ON z.showroom = upper(site_name)
