SELECT creditor_id, report_date, count(*) AS units
FROM legacy_registrations WHERE creditor_name IS NULL GROUP BY ALL
