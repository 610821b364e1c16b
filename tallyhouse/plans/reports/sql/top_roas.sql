FROM {{marketing_performance}} ORDER BY roas DESC, campaign_id, region LIMIT 10
