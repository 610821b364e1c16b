FROM {{forecast_accuracy_by_label: month}}
