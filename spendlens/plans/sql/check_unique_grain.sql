-- needs: keyword_daily
SELECT account_id, campaign_id, ad_group_id, keyword_id, report_date, count(*) AS row_count
FROM keyword_daily GROUP BY ALL HAVING count(*) > 1
