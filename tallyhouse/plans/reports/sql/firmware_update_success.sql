SELECT firmware_version, product_type,
       count(*) AS attempts,
       count(*) FILTER (success_flag = 1) AS successes,
       successes / attempts AS success_rate,
       count(DISTINCT device_id_clean) AS devices,
       devices - count(DISTINCT device_id_clean) FILTER (success_flag = 1) AS stuck_devices
FROM {{silver_firmware}} LEFT JOIN {{device_types}} USING (device_id_clean)
GROUP BY firmware_version, product_type
