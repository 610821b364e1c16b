{{export_cell_counts: sales_mix; late_rate}}
UNION ALL {{export_cell_counts: shipping_sla; late_rate}}
UNION ALL {{export_cell_counts: forecast_accuracy; mape}}
UNION ALL {{export_cell_counts: data_health; value}}
