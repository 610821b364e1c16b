{{view_cell_counts: kpi_daily; kpi_daily}}
UNION ALL {{view_cell_counts: shipping_sla; shipping_sla}}
UNION ALL {{view_cell_counts: sales_mix; sales_mix}}
UNION ALL {{view_cell_counts: marketing_performance; marketing_performance}}
UNION ALL {{view_cell_counts: funnel_daily; funnel_daily_strict}}
UNION ALL {{view_cell_counts: product_quality; product_quality}}
UNION ALL {{view_cell_counts: forecast_accuracy; forecast_accuracy}}
UNION ALL {{view_cell_counts: data_health; data_health}}
