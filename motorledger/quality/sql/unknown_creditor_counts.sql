-- The exact number of current rows of each creditor id without a name.
SELECT creditor_id, count(*) AS units FROM current_registrations
WHERE creditor_id IS NOT NULL AND creditor_name IS NULL GROUP BY ALL
