SELECT campaign_name, objective, region, spend, attributed_revenue, roas
FROM {{marketing_performance}}
WHERE spend > 500
ORDER BY roas DESC, campaign_id, region
LIMIT 15
