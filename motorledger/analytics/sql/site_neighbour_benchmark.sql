WITH located AS (
    SELECT site_id, radians(latitude) AS north, radians(longitude) AS east,
           count(s.vehicle_key) AS vehicles, count(f.vehicle_key) AS financed
    FROM first_sites
    LEFT JOIN first_sales s USING (site_id)
    LEFT JOIN (SELECT DISTINCT vehicle_key FROM current_registrations WHERE is_financed) f
           ON f.vehicle_key = s.vehicle_key
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT a.site_id, a.vehicles, a.financed / nullif(a.vehicles, 0) AS financing_rate,
       count(b.site_id) AS neighbours, coalesce(sum(b.vehicles), 0)::BIGINT AS neighbour_vehicles,
       sum(b.financed) / nullif(sum(b.vehicles), 0) AS neighbour_rate
FROM located a
LEFT JOIN located b
       ON a.site_id <> b.site_id
      AND sin(a.north) * sin(b.north) + cos(a.north) * cos(b.north) * cos(a.east - b.east)
          >= cos(50 / 6371)
GROUP BY ALL
