-- uses: profiled_requests
SELECT request_id, 'device_mismatch' AS policy_name,
       CASE WHEN coalesce(device_id, '') = '' OR devices = [] THEN 'warn'
            WHEN list_contains(devices, device_id) THEN 'pass' ELSE 'fail' END AS verdict,
       CASE WHEN coalesce(device_id, '') = '' THEN 'No device_id provided'
            WHEN verdict = 'warn' THEN 'No device history available'
            WHEN verdict = 'pass' THEN 'Device matches known profile'
            ELSE 'Device ' || device_id[:12] || '... not in known devices' END AS details
FROM profiled_requests
