-- needs: keyword_daily, keyword_latest
SELECT DISTINCT k.account_id, k.campaign_id, k.ad_group_id, k.keyword_id FROM keyword_daily k
WHERE k.keyword_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM keyword_latest d WHERE d.account_id = k.account_id AND d.campaign_id = k.campaign_id
        AND d.ad_group_id = k.ad_group_id AND d.keyword_id = k.keyword_id)
