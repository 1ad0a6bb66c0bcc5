-- uses: activity_scores
SELECT customer_unique_id, recency, frequency, monetary, r_rank, f_rank, m_rank,
    concat(r_rank, f_rank, m_rank) AS rfm_code, rfm_weighted, risk_code
FROM activity_scores WHERE basis = 'uncleaned'
