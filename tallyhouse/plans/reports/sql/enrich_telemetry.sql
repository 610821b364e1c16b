FROM {{silver_telemetry}} LEFT JOIN {{device_types}} USING (device_id_clean)
