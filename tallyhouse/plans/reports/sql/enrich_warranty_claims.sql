FROM {{silver_warranty}} LEFT JOIN {{device_types}} USING (device_id_clean)
