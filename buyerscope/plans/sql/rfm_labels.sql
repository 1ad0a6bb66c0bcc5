-- uses: activity_scores
SELECT customer_unique_id, recency, frequency, monetary, r_rank, f_rank, m_rank, rfm_weighted,
    churn_risk, risk_code
FROM activity_scores WHERE basis = 'clean'
