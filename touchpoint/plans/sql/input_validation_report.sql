-- Total and null rows per table and read column.
SELECT 'sessions' AS table_name, 'visitor_id' AS column_name, count(*) AS total_rows, count(*) - count(visitor_id) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'visit_date' AS column_name, count(*) AS total_rows, count(*) - count(visit_date) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'source' AS column_name, count(*) AS total_rows, count(*) - count(source) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'medium' AS column_name, count(*) AS total_rows, count(*) - count(medium) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'campaign' AS column_name, count(*) AS total_rows, count(*) - count(campaign) AS null_rows FROM sessions
UNION ALL
SELECT 'leads' AS table_name, 'visitor_id' AS column_name, count(*) AS total_rows, count(*) - count(visitor_id) AS null_rows FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'lead_id' AS column_name, count(*) AS total_rows, count(*) - count(lead_id) AS null_rows FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'amount' AS column_name, count(*) AS total_rows, count(*) - count(amount) AS null_rows FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'created_at' AS column_name, count(*) AS total_rows, count(*) - count(created_at) AS null_rows FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'closing_reason' AS column_name, count(*) AS total_rows, count(*) - count(closing_reason) AS null_rows FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'learning_format' AS column_name, count(*) AS total_rows, count(*) - count(learning_format) AS null_rows FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'status_id' AS column_name, count(*) AS total_rows, count(*) - count(status_id) AS null_rows FROM leads
UNION ALL
SELECT 'ya_ads' AS table_name, 'utm_source' AS column_name, count(*) AS total_rows, count(*) - count(utm_source) AS null_rows FROM ya_ads
UNION ALL
SELECT 'ya_ads' AS table_name, 'utm_medium' AS column_name, count(*) AS total_rows, count(*) - count(utm_medium) AS null_rows FROM ya_ads
UNION ALL
SELECT 'ya_ads' AS table_name, 'utm_campaign' AS column_name, count(*) AS total_rows, count(*) - count(utm_campaign) AS null_rows FROM ya_ads
UNION ALL
SELECT 'ya_ads' AS table_name, 'campaign_date' AS column_name, count(*) AS total_rows, count(*) - count(campaign_date) AS null_rows FROM ya_ads
UNION ALL
SELECT 'ya_ads' AS table_name, 'daily_spent' AS column_name, count(*) AS total_rows, count(*) - count(daily_spent) AS null_rows FROM ya_ads
UNION ALL
SELECT 'vk_ads' AS table_name, 'utm_source' AS column_name, count(*) AS total_rows, count(*) - count(utm_source) AS null_rows FROM vk_ads
UNION ALL
SELECT 'vk_ads' AS table_name, 'utm_medium' AS column_name, count(*) AS total_rows, count(*) - count(utm_medium) AS null_rows FROM vk_ads
UNION ALL
SELECT 'vk_ads' AS table_name, 'utm_campaign' AS column_name, count(*) AS total_rows, count(*) - count(utm_campaign) AS null_rows FROM vk_ads
UNION ALL
SELECT 'vk_ads' AS table_name, 'campaign_date' AS column_name, count(*) AS total_rows, count(*) - count(campaign_date) AS null_rows FROM vk_ads
UNION ALL
SELECT 'vk_ads' AS table_name, 'daily_spent' AS column_name, count(*) AS total_rows, count(*) - count(daily_spent) AS null_rows FROM vk_ads
