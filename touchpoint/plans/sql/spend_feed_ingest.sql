-- Both spend feeds with the feed each row came from.
SELECT 'ya_ads' AS feed, ad_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content, campaign_date, daily_spent
FROM ya_ads
UNION ALL
SELECT 'vk_ads' AS feed, ad_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content, campaign_date, daily_spent
FROM vk_ads
