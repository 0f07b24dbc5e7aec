-- The shares by which showrooms are segmented.
WITH pairs AS (
    SELECT aliased_showroom, leasing, lien_1, creditor_id
    FROM first_sales JOIN first_registrations USING (vehicle_key)
), leader AS (
    SELECT creditor_id FROM pairs WHERE creditor_id IS NOT NULL
    GROUP BY creditor_id ORDER BY count(*) DESC, creditor_id LIMIT 1
)
SELECT aliased_showroom AS showroom, count(*) AS vehicles,
       count(*) FILTER (leasing = 'SI') / count(*) AS lease_share,
       count(*) FILTER (lien_1 = 'SI') / count(*) AS lien_share,
       count(leader.creditor_id) / count(*) AS leader_share
FROM pairs LEFT JOIN leader ON leader.creditor_id = pairs.creditor_id
WHERE aliased_showroom IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
