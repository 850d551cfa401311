-- needs: keyword_day
SELECT * EXCLUDE (transfer_source) FROM keyword_day
