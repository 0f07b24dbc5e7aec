SELECT creditor_id, report_date, count(*) AS units
FROM attributed_registrations WHERE creditor_name IS NULL GROUP BY ALL
