-- uses: gold_account_risk_profile
SELECT * FROM gold_account_risk_profile WHERE account_id IS NOT NULL
