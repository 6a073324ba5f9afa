-- uses: profiled_requests
SELECT request_id, n AS tx_count_24h, countries AS usual_countries,
       len(devices) AS known_device_count,
       coalesce(list_contains(devices, device_id), false) AS device_known
FROM profiled_requests
