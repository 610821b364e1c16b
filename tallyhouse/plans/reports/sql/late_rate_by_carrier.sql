SELECT carrier, avg(late_rate) AS late_rate FROM {{shipping_sla}} GROUP BY ALL
