WITH RECURSIVE records AS (
    SELECT src_row, vehicle_key,
           nullif(regexp_replace(upper(vin), '[\s\x0B\x85\pZ]', '', 'g'), '') AS chassis
    FROM keyed_sales
), links AS (
    SELECT a.src_row AS near, b.src_row AS far FROM records a JOIN records b USING (vehicle_key)
    UNION
    SELECT a.src_row, b.src_row FROM records a JOIN records b USING (chassis)
), reach (src_row, reached) AS (
    SELECT src_row, src_row FROM records
    UNION
    SELECT src_row, far FROM reach JOIN links ON near = reached
)
SELECT reach.src_row, min(reached) AS cluster_row, count(*) AS cluster_size,
       count(DISTINCT vehicle_key) AS id_count, count(DISTINCT chassis) AS vin_count
FROM reach JOIN records ON records.src_row = reached GROUP BY ALL
