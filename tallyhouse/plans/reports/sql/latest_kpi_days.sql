FROM {{kpi_daily}} ORDER BY date DESC LIMIT 10
