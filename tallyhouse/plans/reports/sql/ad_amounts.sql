-- Ad reports with their amounts read.
SELECT *,
       ifnull({{value_as_number: replace(spend, '$', '')}}, 0) AS spent,
       if(isnan(attributed_revenue), NULL, attributed_revenue) AS attributed
FROM fact_campaign_performance
