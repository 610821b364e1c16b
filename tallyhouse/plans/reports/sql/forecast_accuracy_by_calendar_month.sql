FROM {{forecast_accuracy_by_label: coalesce(strftime(month_start, '%Y-%m'), month)}}
