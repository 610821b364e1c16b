SELECT campaign_id, campaign_name, objective, region, impressions, clicks, conversions,
       paid / 1e6 AS spend,
       claimed / 1e6 AS attributed_revenue,
       {{value_ratio: clicks; impressions; 4}} AS ctr,
       {{value_ratio: conversions; clicks; 4}} AS cvr,
       {{value_ratio: claimed; paid; 4}} AS roas
FROM (
    SELECT campaign_id, region,
           sum(COLUMNS(['impressions', 'clicks', 'conversions']))::BIGINT,
           sum({{value_in_millionths: spent}}) AS paid,
           sum({{value_in_millionths: attributed}}) AS claimed
    FROM {{ad_amounts}}
    GROUP BY campaign_id, region
) LEFT JOIN dim_campaign USING (campaign_id)
