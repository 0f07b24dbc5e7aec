WITH findings AS (
    SELECT src_row, src_file, vehicle_id, unnest([
        CASE WHEN reg_date IS NULL THEN 'bad_date' END,
        CASE WHEN lien_1 NOT IN ('SI', 'NO') OR lien_2 NOT IN ('SI', 'NO')
               OR leasing NOT IN ('SI', 'NO') THEN 'bad_flag' END,
        CASE WHEN reg_date > file_date THEN 'dated_after_file' END,
        CASE WHEN leasing = 'SI' AND lessor_id IS NULL THEN 'lease_without_lessor' END,
        CASE WHEN lien_1 = 'SI' AND creditor_id IS NULL THEN 'lien_without_creditor' END,
        CASE WHEN vehicle_key IS NULL THEN 'no_vehicle_id' END]) AS reason
    FROM current_registrations
)
SELECT src_row, src_file, vehicle_id, list(reason ORDER BY reason) AS reasons
FROM findings WHERE reason IS NOT NULL GROUP BY ALL
