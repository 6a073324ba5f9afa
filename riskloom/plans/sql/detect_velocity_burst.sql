-- uses: velocity_hits
WITH starts AS (
    SELECT DISTINCT customer_id, t AS first_hit
    FROM velocity_hits hit
    WHERE NOT EXISTS (
        FROM velocity_hits earlier
        WHERE earlier.customer_id = hit.customer_id
          AND earlier.t < hit.t AND earlier.t > hit.t - INTERVAL 120 SECOND)
)
SELECT hit.customer_id, first_hit, max(t) AS last_hit, count(*) AS hit_count,
       max(recent) AS peak_count
FROM velocity_hits hit
ASOF JOIN starts ON starts.customer_id = hit.customer_id AND first_hit <= t
GROUP BY ALL
